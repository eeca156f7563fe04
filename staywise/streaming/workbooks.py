"""Streaming load of booking workbooks as they land.

Two streams follow each other. The first decodes every landed workbook once and
appends its rows to a table of Parquet files. The second loads these rows. It
counts the rows of each booking id in Spark's state store, which looks up only
the ids that a batch has, however many were seen before. An id with more rows
than its batch has came up earlier. The counts are summed before they are
shuffled, so an id that very many rows share is no bottleneck.

Workbooks that land later are loaded later. Those of one batch are judged
together in extract order, so neither the size of batches nor a restart changes
a row. Both streams go on from their checkpoints, and the load commits each
batch once (see ``load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staywise import config
from staywise.operators import cleaning
from staywise.sources.storage import pin
from staywise.sources.workbooks import WORKBOOK_FILES_SCHEMA, decode_workbooks, landed_workbooks
from staywise.streaming.load import StreamingBookingLoad, stream_name


# What Spark's source of binary files gives for each file.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_workbook_folder(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The .xlsx files that land in a folder, as a stream for ``WorkbookStream``."""
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
    )
    return files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"),
                        F.col("modificationTime").alias("landed_at"), "content")


def stream_workbook_table(spark: SparkSession, folder: str) -> DataFrame:
    """The booking workbooks that land as Parquet files of a table with their content, as a stream."""
    return landed_workbooks(spark.readStream.schema(WORKBOOK_FILES_SCHEMA).parquet(folder), "bookings")


class WorkbookStream:
    """Decodes landed workbooks into a table of rows under ``out_dir`` and loads them from there."""

    def __init__(self, load: StreamingBookingLoad, out_dir: str) -> None:
        self.load = load
        self.rows_folder = f"{out_dir.rstrip('/')}/rows"
        self.checkpoints = f"{out_dir.rstrip('/')}/checkpoints"

    def _begin(self, writer: DataStreamWriter, name: str, available_now: bool) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.checkpoints}/{name}")
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        return writer.trigger(**trigger).start()

    def start_decoding(self, workbooks: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Append the rows of a stream of workbooks (source_file, landed_at, content) to the table of rows."""
        # Many small workbooks may land in one file; each task decodes some of them.
        rows = decode_workbooks(workbooks.repartition("source_file"), list(config.BUSINESS_COLUMNS))
        return self._begin(rows.writeStream.format("parquet").option("path", self.rows_folder), "decode", available_now)

    def start_loading(self, spark: SparkSession, available_now: bool = False) -> StreamingQuery:
        """Load the decoded rows. Each batch takes all that were decoded since the last one."""
        rows = spark.readStream.schema(config.BOOKING_ROWS_SCHEMA).parquet(self.rows_folder)
        ids = cleaning.clean_bookings(rows.select("*", F.col("_metadata.file_name").alias("file")))
        # An entry for the file tells the batch which files it has.
        entries = F.array(F.struct(F.lit(None).cast("string").alias("file"), "booking_id"),
                          F.struct("file", F.lit(None).cast("string").alias("booking_id")))
        counts = ids.select(F.inline(entries)).groupBy("file", "booking_id").agg(F.count(F.lit(1)).alias("rows_so_far"))
        return self._begin(counts.writeStream.outputMode("update").foreachBatch(self._load_batch), "load", available_now)

    def _load_batch(self, counts: DataFrame, batch_id: int) -> None:
        spark, name = counts.sparkSession, stream_name(f"{self.checkpoints}/load")
        if self.load.is_committed(spark, batch_id, name):
            return
        counts = pin(counts)
        files = [row["file"] for row in counts.where("file IS NOT NULL").select("file").collect()]
        if not files:
            return
        rows = spark.read.schema(config.BOOKING_ROWS_SCHEMA).parquet(*[f"{self.rows_folder}/{file}" for file in files])
        here = cleaning.clean_bookings(rows).groupBy(F.col("booking_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
        known = counts.where("file IS NULL").join(here, F.col("booking_id").eqNullSafe(F.col("_id"))).where(
            "rows_so_far > _rows").select("booking_id")
        self.load.process_batch(rows, batch_id, name, known_ids=pin(known))

    def run_available(self, workbooks: DataFrame) -> None:
        """Decode and load everything that has landed, then stop."""
        self.start_decoding(workbooks, available_now=True).awaitTermination()
        self.start_loading(workbooks.sparkSession, available_now=True).awaitTermination()
