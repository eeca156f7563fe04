"""Builds packed training sequences from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored in the shared folder and read again as the next stage's documents.
Documents that break the quality rules go first; of exact copies and of similar
documents one stays; secrets in the texts are replaced; at last, all documents
that are left are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.llm.exact_copies import drop_exact_copies
from staywise.llm.packing import pack_documents
from staywise.llm.quality_rules import keep_good_documents
from staywise.llm.secret_scan import redact_secrets
from staywise.llm.similar_sets import drop_similar_documents
from staywise.sources.storage import pin

STAGES = [
    ("quality rules", lambda spark, docs, tables_dir: keep_good_documents(docs)),
    ("exact copies", lambda spark, docs, tables_dir: drop_exact_copies(docs)),
    ("similar documents", lambda spark, docs, tables_dir: drop_similar_documents(docs)),
    ("secrets", lambda spark, docs, tables_dir: redact_secrets(docs)),
    ("packing", lambda spark, docs, tables_dir: pack_documents(docs)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, tables_dir))
    return docs
