"""Registry of published forecast models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_literal, utc_date
from spokeflow.sources.partitioned import PartitionedTable

FORECAST_MODELS = (
    "city_id string, intercept double, coef array<double>, train_rows bigint, "
    "trained_for timestamp, published_at timestamp, trained_date date"
)


class ForecastModelRegistry(PartitionedTable):
    """A table of all published forecast models. Global models have a null ``city_id``.

    The table is append-only, so readers never see an intermediate state between versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FORECAST_MODELS, "trained_date")
        self.create_if_absent()

    def publish(self, models_df: DataFrame, run_time: datetime) -> None:
        """Append models trained on the data available as of ``run_time``."""
        audit_cols = {
            "trained_for": timestamp_literal(run_time),
            "trained_date": utc_date(timestamp_literal(run_time)),
            "published_at": F.current_timestamp(),
        }
        self.append(models_df.withColumns(audit_cols))

    def current(self, run_time: datetime) -> DataFrame:
        """Return each city's latest model with a training cutoff at or before ``run_time``."""
        model_struct = F.struct("trained_for", "published_at", "intercept", "coef")
        eligible_df = self.read().filter(
            F.col("trained_for") <= timestamp_literal(run_time)
        )
        latest_df = eligible_df.groupBy("city_id").agg(
            F.max(model_struct).alias("model")
        )
        return latest_df.select(
            "city_id", "model.trained_for", "model.intercept", "model.coef"
        )

    def trained_between(self, start: datetime, end: datetime) -> bool:
        """Return whether any model's training cutoff is between ``start`` and ``end`` inclusive."""
        in_range = F.col("trained_for").between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return not self.read().filter(in_range).isEmpty()
