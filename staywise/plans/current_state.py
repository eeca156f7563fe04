"""The stored current-state table of bookings, one row per booking id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.operators.upsert import STATE_COLUMNS, merge_latest
from staywise.sources.storage import current_version, stored_table, write_new_version


def merge_into_current_state(updates: DataFrame, target: str) -> str:
    """Merge ``updates`` (from ``upsert_candidates``) into the table at ``target``, which may not exist yet.

    New ids are inserted, and stored rows are replaced by newer versions only.
    The table keeps each row's extract order, so that later merges settle ties
    as one merge of everything would. Returns the new version's folder.
    """
    merged = merge_latest(stored_table(updates.sparkSession, target), updates)
    return write_new_version(merged, target, lambda writer, path: writer.parquet(path))


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    """The bookings of the table at ``target``."""
    return spark.read.parquet(current_version(spark, target)).select(*STATE_COLUMNS)
