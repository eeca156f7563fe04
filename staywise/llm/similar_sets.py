"""Join of texts whose sets of word shingles overlap, by PartEnum signatures.

Two sets with a Jaccard similarity of at least 75 % differ in few elements. How
many depends on the sizes, so signatures are made for bands of sizes; a set
takes part in its own band and the next, where its larger partners are.

The domain of shingle hashes is cut into ranges and each range into parts. If
two sets differ in few elements, some range has few parts in which they differ,
and they agree on the rest of it. So every subset of a range's parts that leaves
out that many makes one signature, a hash of the elements in it. Subsets without
elements say nothing and make none. A set whose elements lie so unevenly that it
could miss a partner thereby is signed again with another cut of the domain, as
is that partner, until no link can be lost.

For sets of over a hundred elements these would be more signatures than elements.
They have undivided ranges, so many that a pair at the very threshold shares 20
signatures on average and misses all with a probability near one in a billion,
whatever the texts are.

Sets that share a signature form a bucket. Each is compared with one leader of
its bucket; only where a bucket then still holds unconnected sets are those
compared with each other, in blocks. Before sets are read, their parity
sketches give a lower bound of the differences. All remaining pairs are
compared exactly within the tasks, which pass on only links that join groups: fewer
than there are sets. Connected components of the links give the classes.

Nulls and odd rows: a null text counts as empty; texts without words link with
nothing; copies of a text link with each other; a null doc_id takes part but
names a class only if the class has no other; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from staywise.operators.joins import broadcast_if_small
from staywise.sources.storage import pin

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SHINGLE_WORDS = 5
PERCENT = 75
# Signatures that a pair at the threshold shares on average, in bands that reach this size.
SHARED_SIGNATURES = 20
LARGE_SET = 100
# Sets of a bucket that are compared with each other in one piece of work, and their elements.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 1 << 22
# Word hashes that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
# Documents whose sets are made at a time.
DOCUMENTS_AT_ONCE = 1000

SETS_SCHEMA = "doc_id long, row_id long, entry_id long, n_shingles long, shingles binary, sketch binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit numbers."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word.encode())
        return value


def shingle_set(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of ``text``; a shorter text is one shingle."""
    words = WORD.findall(text.lower() if text.isascii() else text.translate(LOWER))
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(len(values), SHINGLE_WORDS)
    shingles = np.full(len(values) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        shingles = (shingles + values[k:len(values) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(_mix(shingles))


def packed_set(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each hash, enough to tell the elements of two sets apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_set(content: bytes) -> np.ndarray:
    wide = np.zeros((len(content) // 6, 8), dtype=np.uint8)
    wide[:, 2:] = np.frombuffer(content, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of elements fall on i.

    Two sketches of the same length never differ in more bits than their sets
    differ in elements.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(sketch: np.ndarray, length: int) -> np.ndarray:
    while sketch.shape[-1] > length:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def most_differences(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Elements in which sets of these sizes may differ and still be similar enough."""
    return (100 - PERCENT) * (size_a + size_b) // (100 + PERCENT)


@lru_cache(maxsize=1)
def _bands() -> np.ndarray:
    """Least set size of each band; partners lie in the same band or the next."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(starts[-1] * 100 // PERCENT + 1)
    return np.array(starts)


@lru_cache(maxsize=None)
def band_ranges(band: int) -> tuple[int, int]:
    """Ranges of the domain for a band of large sets, and the least elements that make a signature."""
    largest = int(_bands()[band + 1]) - 1
    differences = int(most_differences(largest, largest))
    ranges = max(1, largest // 100)
    while ranges <= differences:
        common = (largest - differences / 2) / ranges
        two_or_more = 1 - np.exp(-common) * (1 + common)
        if ranges * np.exp(-differences / ranges) * two_or_more >= SHARED_SIGNATURES:
            return ranges, 2
        ranges += max(1, ranges // 50)
    return differences + 1, 1


@lru_cache(maxsize=None)
def band_subsets(band: int) -> tuple[int, np.ndarray]:
    """Ranges of the domain for a band of small sets, and the subsets of a range's parts (rows of 0 and 1).

    Of all cuts that give at most one signature for two elements of the largest
    set, or as few as there can be, the one whose subsets cover most of the domain.
    """
    largest = int(_bands()[band + 1]) - 1
    differences = int(most_differences(largest, largest))
    cuts = []
    for left_out in range(differences + 1):
        ranges = differences // (left_out + 1) + 1
        for parts in range(left_out + 1, largest + 1):
            if ranges * comb(parts, left_out) <= max(differences + 1, largest // 2):
                cuts.append(((parts - left_out) / (parts * ranges), ranges, parts, left_out))
    _, ranges, parts, left_out = max(cuts, key=lambda cut: (cut[0], -cut[2]))
    subsets = np.ones((comb(parts, left_out), parts), dtype=np.uint64)
    for row, absent in zip(subsets, combinations(range(parts), left_out)):
        row[list(absent)] = 0
    return ranges, subsets


def _subset_signatures(shingles: np.ndarray, band: int, differences: int) -> Iterator[np.ndarray]:
    """Signatures that a small set shares with every set that differs from it in so many elements."""
    ranges, subsets = band_subsets(band)
    parts = subsets.shape[1]
    left_out = parts - int(subsets[0].sum())
    places = np.arange(ranges * len(subsets), dtype=np.uint64).reshape(ranges, -1)
    cut = spoilt = 0
    while spoilt <= differences:
        name = np.uint64((band << 40) + (cut << 20))
        mixed = _mix(shingles + _mix(np.array([name + np.uint64(1)])))
        part = ((mixed >> np.uint64(32)) * np.uint64(ranges * parts) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(ranges * parts, dtype=np.uint64)
        np.add.at(sums, part, _mix(mixed))
        filled = (np.bincount(part, minlength=len(sums)) > 0).astype(np.uint64).reshape(ranges, parts)
        made = _mix(_mix(sums.reshape(ranges, parts) @ subsets.T) + places + name)
        yield made[filled @ subsets.T > 0]
        # Differences that it takes to change all signatures: in each range, as many
        # parts as no subset can leave out, or all parts that have elements.
        spoilt = int(np.minimum(filled.sum(axis=1), left_out + 1).sum())
        cut += 1


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set for its band and the next, if partners can be there."""
    made = []
    size = len(shingles)
    largest_partner = size * 100 // PERCENT
    own = int(np.searchsorted(_bands(), size, side="right")) - 1
    for band in (own, own + 1):
        if largest_partner < _bands()[band]:
            continue
        largest = int(_bands()[band + 1]) - 1
        if largest < LARGE_SET:
            made += _subset_signatures(shingles, band, int(most_differences(size, min(largest, largest_partner))))
            continue
        ranges, least = band_ranges(band)
        edges = (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64)
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(shingles + np.uint64(band)))])
        parts = _mix(sums[bounds[1:]] - sums[bounds[:-1]]) + np.arange(ranges, dtype=np.uint64)
        made.append(_mix(parts + np.uint64(band << 40))[np.diff(bounds) >= least])
    return np.concatenate(made)


def _make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of a task's documents; of equal sets only the first is written out."""
    next_row = TaskContext.get().partitionId() << 36
    hashes, seen = _WordHashes(), {}
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(start, DOCUMENTS_AT_ONCE)
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                shingles = shingle_set(text or "", hashes)
                content = packed_set(shingles)
                entry = seen.setdefault(xxhash.xxh3_128_digest(content), next_row) if content else next_row
                first = entry == next_row and len(content) > 0
                rows.append((doc_id, next_row, entry, len(shingles), content if first else None,
                             parity_sketch(shingles) if first else None))
                next_row += 1
                if len(hashes) > REMEMBERED_WORDS:
                    hashes.clear()
            yield _batch(rows, SETS_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    types = {"long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(start, DOCUMENTS_AT_ONCE)
            made = [signatures(unpacked_set(content)) for content in part.column(1).to_pylist()]
            owners = np.repeat(part.column(0).to_numpy(), [len(x) for x in made])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(made).view(np.int64)), pa.array(owners)], names=["signature", "entry_id"]
            )


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (signature, entry_id), sorted, with the first entry of their bucket and whether it has over two members.

    Single rows go, and so does the first row of a pair, which the other names.
    """
    held = np.empty((2, 0), dtype=np.int64)  # the last bucket's rows while it has at most two, as it may go on
    crowded, first = None, None  # signature and first entry of the last bucket if it has more

    def marked(rows: np.ndarray, leader: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        kept = (members > 2) | ((members == 2) & (rows[1] != leader))
        return pa.RecordBatch.from_arrays(
            [pa.array(x[kept]) for x in (*rows, leader, members > 2)], names=["signature", "entry_id", "leader", "crowded"]
        )

    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
        if not rows.size:
            continue
        starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        lengths = np.diff(np.append(starts, rows.shape[1]))
        leader, members = rows[1, starts], lengths.copy()
        if rows[0, 0] == crowded:
            leader[0] = first
            members[0] += 2
        stop = rows.shape[1]
        if members[-1] > 2:
            crowded, first = rows[0, -1], leader[-1]
        else:
            stop = starts[-1]
        held = rows[:, stop:]
        yield marked(rows[:, :stop], np.repeat(leader, lengths)[:stop], np.repeat(members, lengths)[:stop])
    members = np.full(held.shape[1], held.shape[1])
    yield marked(held, held[1, :1].repeat(held.shape[1]), members)


@F.pandas_udf(BooleanType())
def _may_be_similar(size_a: pd.Series, sketch_a: pd.Series, size_b: pd.Series, sketch_b: pd.Series) -> pd.Series:
    allowed = most_differences(size_a.to_numpy(), size_b.to_numpy())
    result = np.zeros(len(allowed), dtype=bool)
    for i, (a, b) in enumerate(zip(sketch_a, sketch_b)):
        a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
        length = min(len(a), len(b))
        result[i] = np.bitwise_count(_folded(a, length) ^ _folded(b, length)).sum() <= allowed[i]
    return pd.Series(result)


@F.pandas_udf(BooleanType())
def _is_similar(set_a: pd.Series, set_b: pd.Series) -> pd.Series:
    result = []
    for a, b in zip(set_a, set_b):
        a, b = unpacked_set(a), unpacked_set(b)
        common = len(np.intersect1d(a, b, assume_unique=True))
        result.append(100 * common >= PERCENT * (len(a) + len(b) - common))
    return pd.Series(result, dtype=bool)


def _joined(pairs: DataFrame, entries: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with n_shingles and ``column`` of both sets."""
    for side in ("a", "b"):
        pairs = pairs.join(entries.select(
            F.col("entry_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col(column).alias(f"x_{side}")
        ), side)
    return pairs


def _needed(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """``entries`` with one of ``ids``. As these are few, the sets of the others need not be shuffled."""
    return entries.join(broadcast_if_small(pin(ids.distinct())), "entry_id", "left_semi")


def _links(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are similar, stored."""
    close = _joined(pairs, entries, "sketch").filter(_may_be_similar("n_a", "x_a", "n_b", "x_b"))
    pairs = pin(close.select("a", "b"))
    entries = _needed(entries, pairs.select(F.explode(F.array("a", "b")).alias("entry_id")))
    return pin(_joined(pairs, entries, "shingles").filter(_is_similar("x_a", "x_b")).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """The least id (label) that each id of ``links`` (a, b) is connected with, stored.

    Every id takes the least label of its neighbours, then the label of its
    label, until nothing changes. Minima are aggregated before they are
    shuffled, and both sides of each join are stored tables, so that an id
    with very many links is split between tasks.
    """
    edges = pin(links.union(links.select("b", "a")).distinct())
    labels = pin(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
                 .select("id", F.least("id", "least").alias("label")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("near"))
        lower = pin(labels.join(near, "id").select("id", F.least("label", "near").alias("next"), "label"))
        above = lower.select(F.col("id").alias("next"), F.col("next").alias("top"))
        jumped = pin(lower.join(above, "next").select("id", F.least("next", "top").alias("label"),
                                                      (F.least("next", "top") < F.col("label")).alias("changed")))
        labels = jumped.select("id", "label")
        if jumped.filter("changed").isEmpty():
            return labels


def _similar_to(one: np.ndarray, many: list[np.ndarray]) -> np.ndarray:
    """Which of ``many`` sorted sets are similar enough to ``one``."""
    lengths = np.array(list(map(len, many)))
    elements = np.concatenate(many)
    found = one[np.minimum(np.searchsorted(one, elements), len(one) - 1)] == elements
    common = np.add.reduceat(found, np.cumsum(lengths) - lengths, dtype=np.int64)
    return 100 * common >= PERCENT * (len(one) + lengths - common)


def _joining_pairs(rows: pd.DataFrame) -> pa.RecordBatch:
    """Pairs of one block that join sets with different labels, fewer than there are sets.

    With the sets at hand, the pairs are similar; with only their sketches, they may be.
    """
    entry, block, size = (rows[name].to_numpy() for name in ("entry_id", "block", "n_shingles"))
    sketches = [np.frombuffer(x, dtype=np.uint64) for x in rows["sketch"]]
    length = min(map(len, sketches))
    bits = np.stack([_folded(x, length) for x in sketches])
    _, group, counts = np.unique(rows["label"].to_numpy(), return_inverse=True, return_counts=True)
    # The most frequent label's sets need no comparison among themselves.
    frequent, one_block = group == counts.argmax(), rows["low"].iloc[0] == rows["high"].iloc[0]
    found = []
    for i in np.flatnonzero(~frequent):
        at = np.flatnonzero((group != group[i]) & ((block != block[i]) | one_block) & (frequent | (entry > entry[i])))
        at = at[np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1) <= most_differences(size[at], size[i])]
        if len(at) and "shingles" in rows:
            at = at[_similar_to(unpacked_set(rows["shingles"].iloc[i]), [unpacked_set(x) for x in rows["shingles"].iloc[at]])]
        for joined, first in zip(*np.unique(group[at], return_index=True)):
            found.append(sorted((entry[i], entry[at[first]])))
            group[group == joined] = group[i]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The joining pairs of each (signature, low, high)."""
    held: pd.DataFrame | None = None
    keys = ["signature", "low", "high"]
    for batch in batches:
        rows = batch.to_pandas()
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        if rows.empty:
            continue
        key = rows[keys].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))), len(rows))
        for start, stop in zip(starts[:-2], starts[1:-1]):
            yield _joining_pairs(rows.iloc[start:stop])
        held = rows.iloc[starts[-2]:]
    if held is not None:
        yield _joining_pairs(held)


def _compared(members: DataFrame, entries: DataFrame, *columns: str) -> DataFrame:
    """Joining pairs among the ``members`` (signature, entry_id, label) of each signature, stored.

    ``columns`` of ``entries`` are compared: sketches, or sketches and sets.
    """
    members = pin(members.join(entries.select("entry_id", "n_shingles"), "entry_id"))
    mixed = pin(members.groupBy("signature").agg(
        F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"),
        F.min("label").alias("least"), F.max("label").alias("most")
    ).filter("least < most").select("signature", F.ceil("size").cast("int").alias("blocks")))
    placed = members.join(mixed, "signature").withColumn("block", F.pmod(F.xxhash64("entry_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = placed.select("signature", "entry_id", "label", "n_shingles", "block", other).select(
        "signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "entry_id", "label", "n_shingles", "block")
    return pin(
        spread.join(_needed(entries, placed.select("entry_id")).select("entry_id", *columns), "entry_id")
        .select("signature", "low", "high", "entry_id", "label", "block", "n_shingles", *columns)
        .repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
        .mapInArrow(_compare_blocks, "a long, b long").distinct()
    )


def _remaining_links(buckets: DataFrame, links: DataFrame, entries: DataFrame) -> DataFrame:
    """Links that join sets which share a bucket but aren't connected by ``links``.

    Sketches first tell which sets of a bucket may belong together. As these
    pairs only join groups, a bucket gives fewer of them than it has sets. The
    sets of each group that they make are then compared exactly, once.
    """
    label = F.coalesce("label", "entry_id").alias("label")
    labels = connected(links).withColumnRenamed("id", "entry_id")
    # With two members, the comparison with the leader was all there is.
    crowded = buckets.filter("crowded").join(labels, "entry_id", "left").select("signature", "entry_id", label)
    possible = _compared(crowded, entries, "sketch")
    groups = connected(links.union(possible)).select(F.col("id").alias("entry_id"), F.col("label").alias("signature"))
    return _compared(groups.join(labels, "entry_id", "left").select("signature", "entry_id", label), entries, "sketch", "shingles")


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, row_id, n_shingles, component_id and the class's first row (label)."""
    rows = pin(docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(_make_sets, SETS_SCHEMA))
    entries = rows.filter(F.col("shingles").isNotNull()).select("entry_id", "n_shingles", "shingles", "sketch")
    signed = entries.select("entry_id", "shingles").mapInArrow(_sign, "signature long, entry_id long")
    buckets = pin(
        signed.repartition("signature").sortWithinPartitions("signature", "entry_id")
        .mapInArrow(_buckets, "signature long, entry_id long, leader long, crowded boolean")
    )
    stars = buckets.filter("entry_id <> leader").select(
        F.least("entry_id", "leader").alias("a"), F.greatest("entry_id", "leader").alias("b")).distinct()
    links = _links(stars, entries)
    labels = connected(links.union(_remaining_links(buckets, links, entries)))
    labelled = pin(
        rows.select("doc_id", "row_id", "entry_id", "n_shingles")
        .join(labels.withColumnRenamed("id", "entry_id"), "entry_id", "left")
        .withColumn("label", F.coalesce("label", "entry_id"))
    )
    least = pin(labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")))
    return labelled.join(least, "label").select("doc_id", "row_id", "n_shingles", "component_id", "label")


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with one document of each class of similar ones, columns unchanged.

    The smallest doc_id of a class stays. Rows that share a doc_id stay if one
    of them does; rows without a doc_id always stay.
    """
    judged = similar_classes(docs).groupBy(F.col("doc_id").alias("_similar")).agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("_first"))
    dropped = broadcast_if_small(pin(judged.filter("NOT _first").select("_similar")))
    return docs.join(dropped, docs["doc_id"] == dropped["_similar"], "left_anti")


def similar_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and the smallest doc_id that it is linked with."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_classes(docs).select("doc_id", "n_shingles", "component_id")
