"""Streaming jobs for scoring and incremental retraining of the linear model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.models import linear, registry
from spokeflow.models.linear import LINEAR_REGRESSION
from spokeflow.sources.partitioned import PartitionedTable
from spokeflow.sources.tables import read_table
from spokeflow.streaming.runner import Source, configure_writer, read_stream

SCORED_ROWS = "row_id bigint, env string, model_id bigint, prediction double"
RETRAINED_MODELS = "intercept double, coef array<double>, train_rows bigint, r2 double, delivery bigint"


def score_arrivals(
    spark: SparkSession,
    source: Source,
    model_table: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming rows with each environment's published model and append the predictions.

    Uses the models published when the stream starts. Restart the stream to pick up newer ones.
    """
    models = registry.serving_models(read_table(spark, model_table, schemas.MODEL_RUNS))
    scored_df = linear.score(read_stream(spark, source, schemas.SCORING_ROWS), models)
    writer = scored_df.select(
        "row_id", "env", "model_id", "prediction"
    ).writeStream.format("parquet")
    return configure_writer(writer, checkpoint, every).start(output)


def retrain_on_delivery(
    spark: SparkSession,
    source: Source,
    model_table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Retrain and save the model after each micro-batch, using all valid rows seen so far.

    The streaming state is a single row of statistical moments, so earlier input is never reread.
    """
    table = _open_retrained_models(spark, model_table)
    table.create_if_absent()

    def fit_and_save_model(moments: DataFrame, batch_id: int) -> None:
        model = LINEAR_REGRESSION.solve(moments.filter("moments.n > 0"))
        table.overwrite_partitions(model.withColumn("delivery", F.lit(batch_id)))

    training_df = LINEAR_REGRESSION.usable(
        read_stream(spark, source, schemas.TRAINING_ROWS)
    )
    writer = (
        training_df.agg(LINEAR_REGRESSION.moments())
        .writeStream.outputMode("complete")
        .foreachBatch(fit_and_save_model)
    )
    return configure_writer(writer, checkpoint, every).start()


def read_latest_retrained_model(spark: SparkSession, model_table: str) -> DataFrame:
    """Return the latest model saved by ``retrain_on_delivery``, or an empty DataFrame if none."""
    table = _open_retrained_models(spark, model_table)
    return table.read_partitions(sorted(table.partitions(), key=int)[-1:])


def _open_retrained_models(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, RETRAINED_MODELS, "delivery")
