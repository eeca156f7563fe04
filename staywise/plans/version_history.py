"""The stored version history of bookings, extended file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.operators.version_history import HISTORY_COLUMNS, extended_history
from staywise.sources.storage import current_version, stored_table, write_new_version


def extend_history(cleaned: DataFrame, target: str) -> str:
    """Add cleaned bookings to the history at ``target``, which may not exist yet.

    Files are added in the order in which they landed, in any grouping.
    Returns the new version's folder.
    """
    history = extended_history(stored_table(cleaned.sparkSession, target), cleaned)
    return write_new_version(history, target, lambda writer, path: writer.parquet(path))


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, target)).select(*HISTORY_COLUMNS)
