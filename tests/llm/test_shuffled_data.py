"""Texts and sets are shuffled no more often than the work needs."""

import numpy as np
import pytest

from staywise.llm import exact_copies, similar_sets
from tests.helpers import shuffled_bytes


@pytest.fixture()
def shuffle_joins(spark):
    """Joins as with tables too large to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_texts_are_shuffled_once(spark):
    # Made-up texts of random letters, longer than what compression looks back on.
    random = np.random.default_rng(1)
    texts = ["".join(map(chr, random.integers(0x4E00, 0x9E00, 100_000))) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gathered = exact_copies.gathered_rows(docs)
    size = sum(len(text.encode()) for text in texts)
    kept = []
    moved = shuffled_bytes(spark, lambda: kept.extend(exact_copies.distinct_texts(gathered).select("row.doc_id").collect()))
    assert len(kept) == len(texts)
    assert 0.5 * size < moved < 1.2 * size


def test_only_compared_sets_are_shuffled(spark, shuffle_joins):
    random = np.random.default_rng(2)
    sets = [np.unique(random.integers(0, 2**64, 5000, dtype=np.uint64)) for _ in range(100)]
    sets[1] = sets[0][:-1]
    entries = similar_sets.pin(spark.createDataFrame(
        [(i, len(x), bytearray(similar_sets.packed_set(x)), bytearray(similar_sets.parity_sketch(x))) for i, x in enumerate(sets)],
        "entry_id long, n_shingles long, shingles binary, sketch binary"))
    members = spark.createDataFrame([(7, 0, 0), (7, 1, 1)], "signature long, entry_id long, label long")
    found = []
    moved = shuffled_bytes(
        spark, lambda: found.extend(similar_sets._compared(members, entries, "sketch", "shingles").collect()))
    assert [tuple(row) for row in found] == [(0, 1)]
    assert moved < 10 * 5000 * 6
