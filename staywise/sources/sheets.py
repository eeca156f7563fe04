"""Readers for the landed sheets and the extract order of booking rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.text import reader_missing_to_null
from staywise.sources.storage import pin

# Column holding the sortable extract-order key of a booking row.
ORDER = "_order"


def spread(df: DataFrame, keys=("source_file", "sheet_row")) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has task slots.

    A table that lands as a few large files (or one file with one row group)
    is otherwise read, cleaned and validated by a handful of tasks. The rows
    are hash-partitioned on their unique key, so the spread is even and
    deterministic on retry. Tables already in enough partitions are unchanged.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) read as they are.
        return df
    if partitions >= slots:
        return df
    return df.repartition(slots, *keys)


def read_booking_rows(spark: SparkSession, path: str) -> DataFrame:
    """Landed booking rows with a declared all-text schema for business columns."""
    return spread(spark.read.schema(config.BOOKING_ROWS_SCHEMA).parquet(path))


def read_property_sheet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(config.PROPERTY_SHEET_SCHEMA).parquet(path)


def read_fx_sheet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(config.FX_SHEET_SCHEMA).parquet(path)


def read_stay_limits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(config.STAY_LIMITS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class LandedTables:
    """The raw inputs of one load."""

    bookings: DataFrame
    properties: DataFrame
    fx: DataFrame
    limits: DataFrame | None = None


def read_landed_tables(spark: SparkSession, folder: str) -> LandedTables:
    """Read booking_rows, property_sheet, fx_sheet and stay_limits from ``folder``."""
    folder = folder.rstrip("/")
    return LandedTables(
        bookings=read_booking_rows(spark, f"{folder}/booking_rows.parquet"),
        properties=read_property_sheet(spark, f"{folder}/property_sheet.parquet"),
        fx=read_fx_sheet(spark, f"{folder}/fx_sheet.parquet"),
        limits=read_stay_limits(spark, f"{folder}/stay_limits.parquet"),
    )


def extract_order(landed_at="landed_at", source_file="source_file", sheet_row="sheet_row") -> Column:
    """Sortable key of the extract order: landing time, then file, then sheet row."""
    return F.struct(
        F.col(landed_at).alias("landed_at"),
        F.col(source_file).alias("source_file"),
        F.col(sheet_row).alias("sheet_row"),
    )


def with_extract_order(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn(ORDER, extract_order())


def apply_reader_markers(bookings: DataFrame, columns=config.BUSINESS_COLUMNS) -> DataFrame:
    """Turn the workbook reader's missing-value markers into nulls."""
    return bookings.withColumns({c: reader_missing_to_null(F.col(c)) for c in columns})


_POSITION_BITS = 33


def with_dense_rank(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_by`` order.

    The rows are range-partitioned and sorted by Spark; each sorted partition
    then numbers its rows, and a per-partition offset (one small row per
    partition) turns local positions into global ones. No step puts all rows,
    or all rows of one hot key, into a single task. The sorted rows are
    checkpointed so that recomputation after a lost executor cannot renumber
    them. ``order_by`` must identify rows uniquely.
    """
    sorted_rows = pin(
        df.orderBy(*order_by).withColumn("_dr_mid", F.monotonically_increasing_id())
    )
    local = sorted_rows.withColumns(
        {
            "_dr_part": F.shiftright(F.col("_dr_mid"), _POSITION_BITS),
            "_dr_pos": F.col("_dr_mid").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    )
    offsets = (
        local.groupBy("_dr_part")
        .agg(F.count(F.lit(1)).alias("_dr_n"))
        .withColumn(
            "_dr_offset",
            F.coalesce(
                F.sum("_dr_n").over(
                    Window.orderBy("_dr_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_dr_part", "_dr_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_dr_part")
        .withColumn(name, (F.col("_dr_offset") + F.col("_dr_pos") + 1).cast("long"))
        .drop("_dr_mid", "_dr_part", "_dr_pos", "_dr_offset")
    )


def scan_booking_extract(bookings: DataFrame) -> DataFrame:
    """Booking rows as text with reader markers applied and the extract order fixed.

    Returns row_order (1-based rank by landed_at, source_file, sheet_row) and
    the 11 business columns.
    """
    marked = apply_reader_markers(bookings)
    ranked = with_dense_rank(
        marked, [F.col("landed_at"), F.col("source_file"), F.col("sheet_row")], "row_order"
    )
    return ranked.select("row_order", *config.BUSINESS_COLUMNS)
