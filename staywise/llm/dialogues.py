"""Chat transcripts from the view of every participant.

A conversation with several speakers gives one training text per speaker: there
the speaker is the assistant, all others are users with their names, and only
the speaker's own turns are to be learned. System turns are the same for all.

A very long conversation is rendered in segments, so that no task holds it
whole: its turns are spread over tasks, and each finds its place from the
lengths of the parts before it.

Nulls and odd rows: a null text counts as empty; a turn without a role is by
the speaker "unknown"; turns without a number come first; turns with the same
number are in order of role and text, repeated rows each count; rows without a
conversation form one of their own; a conversation with system turns only has
no speaker and gives no row; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.sources.storage import pin

SYSTEM = "system"
OPENING, CLOSING = "<|im_start|>", "<|im_end|>\n"
# A segment takes the turns that start within so many characters.
SEGMENT_CHARS = 100_000


def _header(role: Column, speaker: Column) -> Column:
    name = F.regexp_replace(role, "\\s+", "_")
    return F.concat(
        F.lit(OPENING),
        F.when(role == SYSTEM, F.lit(SYSTEM)).when(role == speaker, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )


def speaker_views(turns: DataFrame, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """One row for each conversation, speaker and segment of ``turns`` (conv_id, turn, role, text).

    ``text`` is the rendered dialogue and ``learned`` has the spans of the
    speaker's own words in it, each with its closing mark. Marks that a text
    itself contains get a space, so that they can't pass for real ones.
    """
    clean = turns.select(
        F.struct("conv_id").alias("conversation"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), "<\\|im_", "< |im_").alias("words"),
    )
    order = ["conversation", "turn", "role", "words"]
    placed = pin(
        clean.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    )
    speakers = pin(placed.filter(F.col("role") != SYSTEM).select("conversation", F.col("role").alias("speaker")).distinct())
    seen = placed.join(speakers, "conversation").withColumn("header", _header(F.col("role"), F.col("speaker"))).withColumn(
        "length", F.length("header") + F.length("words") + len(CLOSING))
    view = ["conversation", "speaker"]
    parts = seen.groupBy(*view, "part").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.partitionBy(*view).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = parts.select(*view, "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    within = F.sum("length").over(
        Window.partitionBy(*view, "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    located = seen.withColumn("start", F.coalesce(within, F.lit(0))).join(earlier, [*view, "part"]).withColumn(
        "start", F.col("start") + F.col("earlier"))
    turn = F.struct("place", "start", "header", "words", (F.col("role") == F.col("speaker")).alias("own"))
    segments = located.groupBy(*view, F.floor(F.col("start") / segment_chars).alias("segment")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    own = F.filter("turns", lambda x: x["own"])
    first = F.get("turns", F.lit(0))["start"]

    def span(x: Column) -> Column:
        start = x["start"] - first + F.length(x["header"])
        return F.struct(start.alias("start"), (start + F.length(x["words"]) + len(CLOSING)).alias("end"))

    rendered = F.transform("turns", lambda x: F.concat(x["header"], x["words"], F.lit(CLOSING)))
    return segments.select(
        "conversation.conv_id", "speaker", "segment", F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"), F.transform(own, span).alias("learned"),
    )


def speaker_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would learn it."""
    return speaker_views(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
