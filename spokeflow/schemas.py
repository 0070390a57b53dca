"""Table schemas as Spark DDL strings."""

RAW_EVENTS = (
    "event_id string, station_id string, city_id string, ts_iso timestamp, kind string, "
    "delta bigint, event_date date, ingested_at timestamp"
)
SENSOR_MESSAGES = "message_id bigint, publish_time timestamp, body binary"
PUSH_ENVELOPES = "message_id bigint, publish_time timestamp, data string"
STATIONS = "station_id string, city_id string, region string"
FEATURE_ROWS = "station_id string, feature_name string, window_len string, value double, as_of timestamp"
STATION_FEATURES = f"city_id string, {FEATURE_ROWS}, event_date date"
STAGED_FEATURES = f"batch_id bigint, {FEATURE_ROWS}"
STATION_PREDICTIONS = "station_id string, net_change int, prediction_time string"
TRAINING_ROWS = (
    "row_id bigint, city_id string, observed_at timestamp, "
    "feature_a double, feature_b double, feature_c bigint, target double"
)
SCORING_ROWS = "row_id bigint, city_id string, feature_a double, feature_b double, feature_c bigint"
CLASS_SAMPLES = "sample_id bigint, features array<double>, label int, logged_class int, logged_score double"
MODEL_RUNS = (
    "model_id bigint, run_id bigint, env string, label string, version string, "
    "trained_at timestamp, published_at timestamp, r2 double, coef array<double>, intercept double"
)
BUCKET_OBJECTS = "object_name string, folder string, created_at timestamp, updated_at timestamp, content string"

TABLES = {
    "raw_events": RAW_EVENTS,
    "sensor_messages": SENSOR_MESSAGES,
    "push_envelopes": PUSH_ENVELOPES,
    "stations": STATIONS,
    "station_features": STATION_FEATURES,
    "staged_features": STAGED_FEATURES,
    "station_predictions": STATION_PREDICTIONS,
    "training_rows": TRAINING_ROWS,
    "scoring_rows": SCORING_ROWS,
    "class_samples": CLASS_SAMPLES,
    "model_runs": MODEL_RUNS,
    "bucket_objects": BUCKET_OBJECTS,
}

EVENT_COLUMNS = [
    "event_id",
    "station_id",
    "city_id",
    "ts_iso",
    "kind",
    "delta",
    "event_date",
]
FEATURE_SERIES = ["station_id", "feature_name", "window_len"]
FEATURE_KEY = [*FEATURE_SERIES, "as_of"]
FEATURE_COLUMNS = [*FEATURE_SERIES, "value", "as_of"]
