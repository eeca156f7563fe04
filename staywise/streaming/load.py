"""Streaming booking load over a landing folder of booking-row files.

Files are read with Structured Streaming in landing order and every
micro-batch goes through the same cleaning, validation and enrichment as the
batch load. A booking id is a duplicate when it was seen in any earlier
batch or earlier in the same batch, so the set of seen ids is kept as a table
next to the outputs.

Exactly once: each batch writes its outputs to a folder unique to its
attempt and then appends (batch_id, attempt, stream) to a commit log. Readers
only see committed attempts, and a batch that the log has for the same stream is
skipped when the stream replays it after a restart, so no row is lost or written twice and no
file is ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from staywise import config
from staywise.functions.money import CENTS, is_large, with_large
from staywise.operators import cleaning, enrich, quality, validation
from staywise.operators.joins import broadcast_if_small
from staywise.sources.sheets import ORDER, spread, with_extract_order
from staywise.sources.storage import is_missing, pin

COMMITS = "_commits"
ORDER_TYPE = T.StructType(
    [
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
    ]
)
TABLE_SCHEMAS = {
    "modelled": config.MODELLED_SCHEMA,
    "quarantine": config.QUARANTINE_SCHEMA,
    "seen_ids": T.StructType([T.StructField("booking_id", T.StringType())]),
    "reason_counts": T.StructType(
        [
            T.StructField("landing_day", T.DateType()),
            T.StructField("rejection_reason", T.StringType()),
            T.StructField("quarantined_rows", T.LongType()),
            T.StructField("first_row", ORDER_TYPE),
        ]
    ),
    "revenue_by_month": T.StructType(
        [
            T.StructField("check_in_month", T.DateType()),
            T.StructField("revenue_cents", T.DecimalType(38, 2)),
            T.StructField("large_revenue", T.DoubleType()),
            T.StructField("num_bookings", T.LongType()),
        ]
    ),
    "load_counts": T.StructType(
        [
            T.StructField("raw", T.LongType()),
            T.StructField("quarantined", T.LongType()),
            T.StructField("kept", T.LongType()),
        ]
    ),
}
COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
)
# Batch numbers start anew for each stream, so the log also names the stream.
LOG_SCHEMA = T.StructType([*COMMIT_SCHEMA.fields, T.StructField("stream", T.StringType())])


def stream_name(checkpoint_dir: str) -> str:
    """A stream is known by its checkpoint, which it keeps over restarts."""
    return hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]


class StreamingBookingLoad:
    """Incremental load of booking rows into modelled and quarantine tables under ``out_dir``."""

    def __init__(self, properties_raw: DataFrame, fx_raw: DataFrame, out_dir: str,
                 max_nights: int = config.MAX_NIGHTS, max_guests: int = config.MAX_GUESTS):
        self.properties = cleaning.clean_properties(properties_raw)
        self.fx = cleaning.clean_fx(fx_raw)
        self.out_dir = out_dir.rstrip("/")
        self.max_nights = max_nights
        self.max_guests = max_guests

    @cached_property
    def property_ids(self) -> DataFrame:
        # Stored once for all batches; a property with very many bookings can then be split in the join.
        return pin(quality.distinct_property_ids(self.properties))

    # ------------------------------------------------------------ reading

    def _path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(LOG_SCHEMA).parquet(self._path(COMMITS))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return spark.createDataFrame([], LOG_SCHEMA)

    def committed(self, spark: SparkSession, table: str) -> DataFrame:
        """Rows of ``table`` written by committed batch attempts only."""
        schema = TABLE_SCHEMAS[table]
        full = T.StructType(list(schema.fields) + list(COMMIT_SCHEMA.fields))
        try:
            rows = spark.read.schema(full).parquet(self._path(table))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return spark.createDataFrame([], schema)
        # One commit row per micro-batch ever run: checked before broadcasting.
        commits = broadcast_if_small(self.commits(spark))
        return rows.join(commits, ["batch_id", "attempt"], "left_semi").select(
            *[f.name for f in schema.fields]
        )

    # ------------------------------------------------------------ writing

    def _write(self, df: DataFrame, table: str, batch_id: int, attempt: str) -> DataFrame:
        """Write one attempt's rows of ``table`` and return them as written."""
        path = f"{self._path(table)}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("append").parquet(path)
        return df.sparkSession.read.schema(TABLE_SCHEMAS[table]).parquet(path)

    def is_committed(self, spark: SparkSession, batch_id: int, stream: str) -> bool:
        same = (F.col("batch_id") == batch_id) & (F.coalesce("stream", F.lit("")) == stream)
        return not self.commits(spark).where(same).isEmpty()

    def process_batch(self, batch: DataFrame, batch_id: int, stream: str = "", known_ids: DataFrame | None = None) -> None:
        """Validate one micro-batch against all earlier ones and commit its outputs.

        ``stream`` tells streams apart that write to the same folder. A caller
        that keeps the seen booking ids itself passes those of the batch that
        came before as ``known_ids``; otherwise they are kept beside the outputs.
        """
        spark = batch.sparkSession
        if self.is_committed(spark, batch_id, stream):
            return
        attempt = uuid.uuid4().hex
        # Cleaned once, by all task slots even if the batch is a single file; later steps read only the columns they use.
        cleaned = pin(with_extract_order(cleaning.clean_bookings(spread(batch))))

        repeated = None
        if known_ids is None:
            # One count per booking id serves all steps that look at ids.
            ids = pin(cleaned.groupBy("booking_id").agg(F.count(F.lit(1)).alias("id_rows")))
            repeated = ids.where("id_rows > 1")
            seen = self._seen_ids_in_range(spark, ids).withColumnRenamed("booking_id", "_seen_id")
            known = pin(ids.select("booking_id").join(seen, F.col("booking_id").eqNullSafe(F.col("_seen_id")), "left_semi"))
        else:
            known = known_ids
        # Accepted and rejected rows are each judged from the cleaned ones, which costs less than storing all of them again.
        flagged = validation.apply_rules(
            validation.with_listed_flag(
                validation.with_duplicate_flag(cleaned, known_ids=known, repeated_ids=repeated), self.property_ids),
            validation.booking_rules(self.max_nights, self.max_guests),
        )
        modelled = self._write(
            enrich.transform_bookings(validation.accepted_rows(flagged), self.properties, self.fx),
            "modelled", batch_id, attempt,
        )
        rejected = pin(flagged.where(F.col(validation.REASON).isNotNull()).select(*config.QUARANTINE_COLUMNS, ORDER))
        reasons = rejected.groupBy(
            F.col(f"{ORDER}.landed_at").cast("date").alias("landing_day"), validation.REASON
        ).agg(F.count(F.lit(1)).alias("quarantined_rows"), F.min(ORDER).alias("first_row"))
        revenue = modelled.groupBy(
            F.trunc(F.col("check_in").cast("date"), "month").alias("check_in_month")
        ).agg(
            F.sum(F.when(~is_large(F.col("revenue_zar")), F.col("revenue_zar").cast(CENTS))).alias("revenue_cents"),
            F.sum(F.when(is_large(F.col("revenue_zar")), F.col("revenue_zar"))).alias("large_revenue"),
            F.count("booking_id").alias("num_bookings"),
        )
        one, rows = F.lit(0).alias("_one"), F.count(F.lit(1))
        counts = (
            cleaned.agg(one, rows.alias("raw"))
            .join(rejected.agg(one, rows.alias("quarantined")), "_one")
            .join(modelled.agg(one, rows.alias("kept")), "_one").drop("_one")
        )

        self._write(validation.quarantine_rows(rejected), "quarantine", batch_id, attempt)
        if known_ids is None:
            listed = known.withColumnRenamed("booking_id", "_known_id")
            new_ids = ids.select("booking_id").join(listed, F.col("booking_id").eqNullSafe(F.col("_known_id")), "left_anti")
            self._write(new_ids.sortWithinPartitions("booking_id"), "seen_ids", batch_id, attempt)
        self._write(reasons, "reason_counts", batch_id, attempt)
        self._write(revenue, "revenue_by_month", batch_id, attempt)
        self._write(counts, "load_counts", batch_id, attempt)
        spark.createDataFrame([(batch_id, attempt, stream)], LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self._path(COMMITS))

    def _seen_ids_in_range(self, spark: SparkSession, ids: DataFrame) -> DataFrame:
        """Seen ids that can match this batch: within its id range, or null.

        The range is exact (no id outside it can match), and because seen
        ids are written sorted, the Parquet reader skips row groups whose
        min/max statistics fall outside it; with ids issued roughly in time
        order, a batch reads a small part of the history.
        """
        bounds = ids.agg(F.min("booking_id").alias("lo"), F.max("booking_id").alias("hi"),
                         F.count_if(F.col("booking_id").isNull()).alias("nulls")).first()
        seen = self.committed(spark, "seen_ids")
        in_range = F.lit(False)
        if bounds["lo"] is not None:
            in_range = F.col("booking_id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
        if bounds["nulls"]:
            in_range = in_range | F.col("booking_id").isNull()
        return seen.where(in_range)

    def start(self, landing_glob: str, checkpoint_dir: str, max_files_per_trigger: int | None = 1,
              available_now: bool = True) -> StreamingQuery:
        """Start reading landed booking files (in landing order) into the load.

        Without ``max_files_per_trigger``, a batch takes every file that has landed. Deliveries
        of many files need that: their files land at once, in any order, and are judged together.
        """
        spark = self.properties.sparkSession
        reader = spark.readStream.schema(config.BOOKING_ROWS_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing_glob)
        writer = stream.writeStream.foreachBatch(partial(self.process_batch, stream=stream_name(checkpoint_dir))).option(
            "checkpointLocation", checkpoint_dir
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    # ------------------------------------------------------------ results

    def modelled(self, spark: SparkSession) -> DataFrame:
        return self.committed(spark, "modelled")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.committed(spark, "quarantine")

    def reason_counts_by_landing_day(self, spark: SparkSession) -> DataFrame:
        return self.committed(spark, "reason_counts").groupBy("landing_day", "rejection_reason").agg(
            F.sum("quarantined_rows").cast("long").alias("quarantined_rows")
        )

    def revenue_by_arrival_month(self, spark: SparkSession) -> DataFrame:
        return (
            self.committed(spark, "revenue_by_month")
            .groupBy("check_in_month")
            .agg(
                with_large(F.sum("revenue_cents").cast("double"), F.sum("large_revenue")).alias("total_revenue_zar"),
                F.sum("num_bookings").cast("long").alias("num_bookings"),
            )
            .orderBy("check_in_month")
        )

    def dq_summary(self, spark: SparkSession) -> DataFrame:
        """The data-quality summary over everything committed so far, in summary order."""
        totals = self.committed(spark, "load_counts").agg(
            F.sum("raw").cast("long").alias("raw"),
            F.sum("kept").cast("long").alias("kept"),
            F.sum("quarantined").cast("long").alias("quarantined"),
        )
        raw_issue, raw_res = config.SUMMARY_RAW
        kept_issue, kept_res = config.SUMMARY_KEPT
        q_issue, q_res = config.SUMMARY_QUARANTINED

        def entry(issue, count, resolution, pos):
            return F.struct(F.lit(issue).alias("issue"), F.coalesce(count, F.lit(0)).cast("long").alias("count"),
                            F.lit(resolution).alias("resolution"), F.lit(pos).cast("long").alias("_pos"))

        head = totals.select(F.inline(F.array(
            entry(raw_issue, F.col("raw"), raw_res, 1),
            entry(kept_issue, F.col("kept"), kept_res, 2),
            entry(q_issue, F.col("quarantined"), q_res, 3),
        )))
        per_reason = self.committed(spark, "reason_counts").groupBy(
            F.col("rejection_reason").alias("issue")
        ).agg(F.sum("quarantined_rows").cast("long").alias("count"), F.min("first_row").alias("_first"))
        position = F.row_number().over(Window.orderBy(F.desc("count"), "_first")) + 3
        reasons = per_reason.select(
            "issue", "count", F.lit(config.RESOLUTION_QUARANTINED).alias("resolution"),
            position.cast("long").alias("_pos"),
        )
        return head.unionByName(reasons).orderBy("_pos").drop("_pos")
