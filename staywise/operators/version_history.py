"""The version history of every booking, from its re-sent rows.

Rows of one booking that follow each other with the same content are one
version; a change starts the next, also a change back. Equal rows are first
joined into runs within each landed file, and the runs are then joined across
files. A window over one booking thus holds one row per file at most, however
many rows carry the same id.

A stored history is extended the same way: each booking's current version acts
as a run that precedes the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.operators.analysis import VERSION_COLUMNS

HISTORY_COLUMNS = ("booking_id", "version", *VERSION_COLUMNS, "n_rows", "valid_from", "valid_to")
_PIECE = ("booking_id", "_new", "landed_at", "source_file")


def _runs(cleaned: DataFrame) -> DataFrame:
    """Unbroken runs of equal rows of a booking within one file."""
    in_file = Window.partitionBy("booking_id", "landed_at", "source_file").orderBy("sheet_row")
    rows = cleaned.where(F.col("booking_id").isNotNull()).select(
        "booking_id", "landed_at", "source_file", "sheet_row", F.struct(*VERSION_COLUMNS).alias("content"))
    changed = ~F.col("content").eqNullSafe(F.lag("content").over(in_file))
    return (
        rows.withColumn("_changed", changed.cast("long"))
        .withColumn("run", F.sum("_changed").over(in_file))
        .groupBy("booking_id", "landed_at", "source_file", "run")
        .agg(F.min_by("content", "sheet_row").alias("content"), F.count(F.lit(1)).alias("n_rows"))
        .withColumns({"_new": F.lit(True), "valid_from": F.col("landed_at")})
    )


def extended_history(history: DataFrame | None, cleaned: DataFrame) -> DataFrame:
    """``history`` with the rows of ``cleaned``, all of which landed after those it was made from.

    ``cleaned`` has cleaned bookings with landed_at, source_file and sheet_row.
    Rows without an id have no history. A version holds from valid_from up to,
    but not including, valid_to.
    """
    pieces = _runs(cleaned)
    if history is not None:
        current = history.where(F.col("valid_to").isNull()).select(
            "booking_id", F.lit(False).alias("_new"), F.col("valid_from").alias("landed_at"),
            F.lit("").alias("source_file"), F.col("version").alias("run"), F.struct(*VERSION_COLUMNS).alias("content"),
            "n_rows", "valid_from")
        pieces = current.unionByName(pieces)
    by_file = Window.partitionBy("booking_id").orderBy("_new", "landed_at", "source_file")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    files = (
        pieces.groupBy(*_PIECE)
        .agg(F.max("run").alias("_runs"), F.min_by("content", "run").alias("_first"), F.max_by("content", "run").alias("_last"))
        .withColumn("_joined", F.col("_first").eqNullSafe(F.lag("_last").over(by_file)).cast("long"))
        .withColumn("_offset", F.coalesce(F.sum(F.col("_runs") - F.col("_joined")).over(before), F.lit(0)) - F.col("_joined"))
        .select(*_PIECE, "_offset")
    )
    numbered = pieces.join(files, list(_PIECE)).withColumn("version", F.col("_offset") + F.col("run"))
    # Every version also tells the one before it when it ended.
    start = F.struct("version", "content", "n_rows", "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    end = F.struct((F.col("version") - 1).alias("version"), F.lit(None).alias("content"), F.lit(0).alias("n_rows"),
                   F.lit(None).alias("valid_from"), F.col("valid_from").alias("valid_to"))
    versions = (
        numbered.select("booking_id", F.inline(F.array(start, end)))
        .groupBy("booking_id", "version")
        .agg(F.first("content", ignorenulls=True).alias("content"), F.sum("n_rows").alias("n_rows"),
             F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"))
        .where("n_rows > 0")
        .select("booking_id", "version", "content.*", "n_rows", "valid_from", "valid_to")
    )
    return versions if history is None else history.where(F.col("valid_to").isNotNull()).unionByName(versions)


def bookings_as_of(history: DataFrame, moment) -> DataFrame:
    """The version of each booking that was known at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in VERSION_COLUMNS)
# DuckDB: the history from CTE cb (cleaned bookings), with one window over all rows of a booking.
VERSION_HISTORY_SQL = f"""
SELECT booking_id, version, {', '.join(f'any_value({c}) AS {c}' for c in VERSION_COLUMNS)},
  count(*) AS n_rows, min(landed_at) AS valid_from,
  lead(min(landed_at)) OVER (PARTITION BY booking_id ORDER BY version) AS valid_to
FROM (
  SELECT *, CAST(sum(new) OVER (PARTITION BY booking_id ORDER BY landed_at, source_file, sheet_row) AS BIGINT) AS version
  FROM (SELECT *, CASE WHEN row_number() OVER w > 1 AND {_SAME} THEN 0 ELSE 1 END AS new
    FROM cb WHERE booking_id IS NOT NULL
    WINDOW w AS (PARTITION BY booking_id ORDER BY landed_at, source_file, sheet_row)) marked) numbered
GROUP BY booking_id, version
"""
