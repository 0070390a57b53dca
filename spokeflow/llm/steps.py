"""Checkpointing of intermediate DataFrames for operators that run multiple jobs."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from spokeflow.sources.folders import staged


class CheckpointManager(ExitStack):
    """Context manager that writes DataFrames to shared storage and deletes them on exit."""

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once, truncating its lineage. The result survives executor loss."""
        return self.enter_context(staged(df))
