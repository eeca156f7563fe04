"""Labelled samples that the text classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 12_000


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, parts: int, part: int, limit: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents that aren't held out.

    Labels without a document, a value or an id are left out; of several labels
    for a document the highest counts. The ids are few by the limit, so they
    are sent to the documents and no text is shuffled.
    """
    usable = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    chosen = (
        usable.groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
