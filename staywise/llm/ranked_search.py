"""Ranked search for many short texts in all documents, by K2-treaps.

Documents are indexed in blocks. A block is a grid of terms and documents that
holds what a term adds to a document's score. A quadtree of the filled cells
keeps the highest value of every quarter. An item's terms walk down this tree
together: for a range of documents, the maxima of the cells that its terms'
rows pass through add up to a bound of all scores in it. Ranges are opened best
first, until no open one can reach the 50 best documents known.

Only terms of the items are indexed. Each task passes an item's 50th best score
on from block to block, and the best of all blocks are ranked together.

Nulls and odd rows: texts without terms match nothing; repeated rows are ranked
each; rows without a doc_id count in the statistics but aren't ranked; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.sources.storage import pin

BEST = 50
# Items whose terms are sent to the tasks in one search, and documents of a block.
ITEMS_AT_ONCE, BLOCK_DOCUMENTS = 5000, 1 << 14
# Ranges of documents that are opened at a time.
OPENED = 256
# Letters and digits stay, with A to Z in lower case; all others separate terms.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return list(filter(None, (text or "").encode().translate(TERM_BYTES).split(b" ")))


def weight(documents: int, holders: int) -> int:
    """How much a term counts, by the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What terms add to the scores of documents with ``lengths`` terms, in whole numbers."""
    norm = 50 + 50 * lengths * documents // total
    return weights * (1_000_000_000 * times // (1000 * times + 20 * norm))


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers at every other place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """Quadtree over the filled cells of a grid of terms (rows) and documents (columns)."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.levels = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, cells = codes[order], values[order]
        # Cell 0 stands for all empty ones.
        maxima, children, first = [np.zeros(1, np.int64), cells], [np.zeros((1 + len(cells), 4), np.int32)], 1
        for _ in range(self.levels):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])[:len(parents)])
            quarters = np.zeros((len(starts), 4), dtype=np.int32)
            which = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
            quarters[which, (codes & np.uint64(3)).astype(np.int64)] = first + np.arange(len(codes))
            first += len(codes)
            cells, codes = np.maximum.reduceat(cells, starts) if len(starts) else cells, parents[starts]
            maxima.append(cells)
            children.append(quarters)
        self.maxima, self.children = np.concatenate(maxima), np.concatenate(children).ravel()
        self.root = first if len(cells) else 0

    def search(self, rows: np.ndarray, least: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``best`` highest sums over ``rows`` of at least ``least``, and those sums.

        Of equal sums, the smaller columns come first.
        """
        level, place = np.array([self.levels]), np.zeros(1, dtype=np.int64)
        cells = np.full((1, len(rows)), self.root)
        bound = self.maxima[cells].sum(axis=1)
        columns, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        while len(bound):
            chosen = np.zeros(len(bound), dtype=bool)
            chosen[np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else slice(None)] = True
            down = level[chosen] - 1
            quarter = cells[chosen] * 4 + ((rows >> down[:, None] & 1) << 1)
            below = np.concatenate([self.children[quarter], self.children[quarter + 1]])
            new_place = np.concatenate([2 * place[chosen], 2 * place[chosen] + 1])
            new_level, new_bound = np.tile(down, 2), self.maxima[below].sum(axis=1)
            done = (new_level == 0) & (new_bound >= least)
            if done.any():
                columns, scores = np.append(columns, new_place[done]), np.append(scores, new_bound[done])
                order = np.lexsort((columns, -scores))[:best]
                columns, scores = columns[order], scores[order]
                if len(scores) == best:
                    least = max(least, int(scores[-1]))
            rest = ~chosen & (bound >= least)
            more = (new_level > 0) & (new_bound >= least)
            level, place = np.append(level[rest], new_level[more]), np.append(place[rest], new_place[more])
            bound, cells = np.append(bound[rest], new_bound[more]), np.concatenate([cells[rest], below[more]])
        return columns, scores


def _postings(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """For each row of ``docs``: doc_id, number of terms, and the items' terms in it with their times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1).to_pylist():
                terms = terms_of(text)
                known = np.array([row for row in map(rows.get, terms) if row is not None], dtype="<u4")
                own, n = np.unique(known, return_counts=True)
                lengths.append(len(terms))
                found.append(own.tobytes())
                times.append(n.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n_terms long, terms binary, times binary")


def _holders(postings: DataFrame, n_terms: int) -> dict[int, int]:
    """Documents that hold each term; there are no more than the items have terms."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4")
            holders += np.bincount(held, minlength=n_terms)
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holders[found])], names=["term", "holders"])

    counts = postings.select("terms").mapInArrow(summed, "term long, holders long").groupBy("term").agg(F.sum("holders"))
    return {term: holders for term, holders in counts.collect()}


def _search_blocks(postings: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int,
                   total: int) -> DataFrame:
    """The best documents of each block for every item, as far as they may be among the best of all."""
    # Rows of similar weight lie side by side, so that the maxima of quarters are close to their cells.
    row_of = np.empty(len(weights), dtype=np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(weights))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                held.append(batch.slice(start, BLOCK_DOCUMENTS))
                size += held[-1].num_rows
                if size >= BLOCK_DOCUMENTS:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {item: np.empty(0, dtype=np.int64) for item, _ in items}
        for block in blocks(batches):
            block = block.sort_by("doc_id")
            lengths = block["n_terms"].to_numpy()
            terms = [np.frombuffer(x, dtype="<u4") for x in block["terms"].to_pylist()]
            columns = np.repeat(np.arange(len(terms)), list(map(len, terms)))
            terms = np.concatenate(terms).astype(np.int64)
            times = np.frombuffer(b"".join(block["times"].to_pylist()), dtype="<u4").astype(np.int64)
            treap = Treap(row_of[terms], columns, impacts(weights[terms], times, lengths[columns], documents, total))
            doc_ids = block["doc_id"].to_numpy()
            for item, own in items:
                best = known[item]
                places, scores = treap.search(row_of[own], max(1, int(best[-1]) if len(best) == BEST else 1))
                known[item] = -np.sort(-np.append(best, scores))[:BEST]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), item)), pa.array(doc_ids[places].astype(np.int64)), pa.array(scores)],
                    names=["item_id", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL AND length(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The 50 documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Rarer terms, more of them and shorter documents score higher. Of equal
    scores the smaller doc_id comes first. The items are searched in groups, each
    of which reads the documents once.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id long, doc_id long, score long")
    texts = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while group := list(islice(texts, ITEMS_AT_ONCE)):
        wanted = [(item, set(terms_of(text))) for item, text in group]
        rows = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in wanted))))}
        if not rows:
            continue
        postings = pin(_postings(docs, rows))
        documents, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = _holders(postings, len(rows))
        weights = np.array([weight(documents, holders.get(i, 0)) for i in range(len(rows))], dtype=np.int64)
        searched = [(item, np.array(sorted(map(rows.get, terms)), dtype=np.int64)) for item, terms in wanted if terms]
        result = result.unionByName(_search_blocks(postings, searched, weights, documents, total))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select(
        "item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
