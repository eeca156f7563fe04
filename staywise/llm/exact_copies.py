"""Exact deduplication with an extendible-hash index in shared files.

Texts are equal when they are identical without their white space. Tasks first
gather the copies in their own part of the table, so that a text with very many
copies reaches the index a few times only. The gathered entries lie as files in
the shared folder. A directory maps the leading bits of a text's hash to a
bucket; a bucket that would hold too much text is split by one more bit. The
task that owns a bucket reads its entries in key order, chains the texts whose
hashes collide, and compares their bytes.

Of equal texts the longest original stays, then the one with the smallest
doc_id (nulls last), then any one. Nulls and odd rows: a null text counts as
empty, and all empty texts are copies of each other; of rows that repeat whole,
one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.sources.storage import pin

WHITE_SPACE = b" \t\n\x0b\x0c\r"
HASH_BITS = 63
# Bytes of distinct text that a bucket may hold before it is split.
BUCKET_BYTES = 16 * 1024 * 1024
# Buckets at which they grow instead, so that the directory stays small. Their texts are read as a stream.
MANY_BUCKETS = 1 << 16
# Bytes of rows among which a task gathers copies at a time.
GATHERED_BYTES = 32 * 1024 * 1024

MARKS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    # The rest is set on one row of each entry, the one that would stay.
    T.StructField("hash", T.LongType()),
    T.StructField("normal_bytes", T.LongType()),
    T.StructField("copies", T.LongType()),
])


def _normal(text: bytes | None) -> bytes:
    return (text or b"").translate(None, WHITE_SPACE)


def _marked(held: list[pa.RecordBatch], first_row: int) -> Iterator[pa.RecordBatch]:
    """The held batches (id, text, n_points, row) with the columns of MARKS."""
    entries: dict[bytes, int] = {}
    best: list[tuple] = []
    copies: list[int] = []
    entry_of_row: list[int] = []
    row = 0
    for batch in held:
        ids, points = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for doc_id, n_points, text in zip(ids, points, batch.column(1).cast(pa.binary()).to_pylist()):
            rank = (-n_points, doc_id is None, doc_id or 0, row)
            entry = entries.setdefault(_normal(text), len(best))
            if entry == len(best):
                best.append(rank)
                copies.append(1)
            else:
                best[entry] = min(best[entry], rank)
                copies[entry] += 1
            entry_of_row.append(entry)
            row += 1
    hashes: list[int | None] = [None] * row
    sizes, counts = hashes.copy(), hashes.copy()
    for text, entry in entries.items():
        at = best[entry][-1]
        hashes[at], sizes[at], counts[at] = xxhash.xxh64_intdigest(text) >> 1, len(text), copies[entry]
    start = 0
    for batch in held:
        part = slice(start, start := start + batch.num_rows)
        rows = np.arange(part.start, part.stop) + first_row
        marks = [rows, np.array(entry_of_row[part], dtype=np.int64) + first_row, hashes[part], sizes[part], counts[part]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(3), *[pa.array(values, pa.int64()) for values in marks]], names=["row", *MARKS.names]
        )


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_row = TaskContext.get().partitionId() << 36
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) > GATHERED_BYTES:
            yield from _marked(held, next_row)
            next_row += sum(x.num_rows for x in held)
            held = []
    if held:
        yield from _marked(held, next_row)


def bucket_starts(
    entries: DataFrame, bucket_bytes: int = BUCKET_BYTES, many_buckets: int = MANY_BUCKETS
) -> np.ndarray:
    """Directory of the index: the least hash of each bucket, ascending.

    ``entries`` has hash and normal_bytes. The directory begins at the depth
    that the total size asks for. Buckets with too much distinct text are split
    by one more bit of the hash until they fit or hold a single hash. What fits
    grows with the total once that would fill ``many_buckets``.
    """
    keys = pin(entries.groupBy("hash").agg(F.max("normal_bytes").alias("normal_bytes")))
    total = keys.agg(F.sum("normal_bytes")).first()[0] or 0
    bucket_bytes = max(bucket_bytes, total // many_buckets)
    depth = int(total // bucket_bytes).bit_length()
    depths = {i << (HASH_BITS - depth): depth for i in range(1 << depth)}
    while True:
        starts = np.array(sorted(depths), dtype=np.int64)
        sizes = keys.groupBy(_bucket_of(starts)("hash").alias("bucket")).agg(
            F.sum("normal_bytes").alias("held"), (F.min("hash") < F.max("hash")).alias("divisible")
        )
        full = sizes.filter((F.col("held") > bucket_bytes) & F.col("divisible")).select("bucket").collect()
        if not full:
            return starts
        for (bucket,) in full:
            start = int(starts[bucket])
            depths[start] += 1
            depths[start + (1 << (HASH_BITS - depths[start]))] = depths[start]


def _bucket_of(starts: np.ndarray) -> Callable:
    @F.pandas_udf("long")
    def bucket(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, hashes.to_numpy(), side="right") - 1)

    return bucket


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of entries that come sorted by hash, the row that stays first."""
    names = ["row", "keep_row", "group_size", "text_sha256", "entry_ids"]
    present, chain, open_rows = None, {}, None  # chain: by text, its place among the rows and its totals

    def closed(rows: pa.Array, found: list[tuple[bytes, list]]) -> pa.RecordBatch:
        places, row_ids, sizes, entry_ids = zip(*[totals for _, totals in found])
        return pa.RecordBatch.from_arrays(
            [rows.take(pa.array(places)), pa.array(row_ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array([hashlib.sha256(text).hexdigest() for text, _ in found]),
             pa.array(entry_ids, pa.list_(pa.int64()))],
            names=names,
        )

    for batch in batches:
        rows = pa.concat_arrays([open_rows, batch.column(0)]) if chain else batch.column(0)
        before = len(rows) - batch.num_rows
        done: list[tuple[bytes, list]] = []
        columns = [batch.column(i).to_pylist() for i in range(2, 6)]
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for i, (text, key, row_id, entry_id, copies) in enumerate(zip(texts, *columns), before):
            if key != present:
                done.extend(chain.items())
                present, chain = key, {}
            totals = chain.setdefault(_normal(text), [i, row_id, 0, []])
            totals[2] += copies
            totals[3].append(entry_id)
        if done:
            yield closed(rows, done)
        open_rows = rows.take(pa.array([totals[0] for totals in chain.values()], pa.int64()))
        for place, totals in enumerate(chain.values()):
            totals[0] = place
    if chain:
        yield closed(open_rows, list(chain.items()))


def gathered_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` (as struct ``row``) with the columns of MARKS, stored in the shared folder."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    staged = docs.select(F.col(f"`{id_col}`").cast("long"), text, F.length(text), row)
    schema = T.StructType([T.StructField("row", staged.schema[3].dataType), *MARKS.fields])
    return pin(staged.mapInArrow(_gather, schema))


def distinct_texts(gathered: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text of ``gathered_rows``: the row that stays and what it stands for.

    Columns: row, keep_row (its row_id), group_size, text_sha256 (of the text
    without white space) and entry_ids (the entries with this text).
    """
    entries = gathered.filter(F.col("hash").isNotNull())
    starts = bucket_starts(entries.select("hash", "normal_bytes"))
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    owned = (
        entries.select("row", "hash", "row_id", "entry_id", "copies", _bucket_of(starts)("hash").alias("bucket"))
        .repartition("bucket")
        # Taken from the row only here, so that each text is shuffled once.
        .select("row", text.alias("text"), "hash", "row_id", "entry_id", "copies",
                F.col(f"row.`{id_col}`").cast("long").alias("id"))
        .sortWithinPartitions("hash", F.length("text").desc(), F.col("id").asc_nulls_last(), "row_id")
    )
    schema = T.StructType([
        gathered.schema["row"], T.StructField("keep_row", T.LongType()), T.StructField("group_size", T.LongType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("entry_ids", T.ArrayType(T.LongType())),
    ])
    return owned.select("row", "text", "hash", "row_id", "entry_id", "copies").mapInArrow(_compare, schema)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, columns unchanged."""
    return distinct_texts(gathered_rows(docs)).select("row.*")


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stands for its text and how many share it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    gathered = gathered_rows(docs)
    index = pin(distinct_texts(gathered).select(
        F.explode("entry_ids").alias("entry_id"), F.col("row.doc_id").alias("keep_id"),
        "keep_row", "group_size", "text_sha256",
    ))
    return gathered.select("row.doc_id", "row_id", "entry_id").join(index, "entry_id").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
