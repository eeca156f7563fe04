"""Modelled bookings as a table partitioned by check-in month, clustered by property."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise import config
from staywise.sources.storage import current_version, pin, write_new_version

PARTITIONED_SCHEMA = T.StructType(
    list(config.MODELLED_SCHEMA.fields) + [T.StructField("check_in_month", T.DateType())]
)


def write_partitioned_bookings(modelled: DataFrame, target: str,
                               range_partitions: int | None = None,
                               max_records_per_file: int = 5_000_000) -> str:
    """Write a new version of the table, one folder per check_in_month, rows sorted by property.

    Rows are range-partitioned on (check_in_month, property_id, booking_id), so
    a busy month, or one property's month, is spread over several tasks and
    files instead of one, and every file holds its rows in property order for efficient property filters.
    The new version replaces the whole table for readers; no stale month
    survives. The rows are stored first: finding the ranges samples them, which
    would otherwise run the whole load a second time. Returns the version folder.
    """
    month = F.trunc(F.col("check_in").cast("date"), "month")
    rows = pin(modelled.select(*config.MODELLED_COLUMNS)).withColumn("check_in_month", month)
    n = range_partitions or modelled.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid_out = rows.repartitionByRange(int(n), "check_in_month", "property_id", "booking_id").sortWithinPartitions(
        "check_in_month", "property_id"
    )
    return write_new_version(
        laid_out, target,
        lambda writer, path: writer.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("check_in_month").parquet(path),
    )


def read_partitioned_bookings(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the partitioned table; month filters prune folders."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(current_version(spark, target)).select(
        *[f.name for f in PARTITIONED_SCHEMA.fields]
    )
