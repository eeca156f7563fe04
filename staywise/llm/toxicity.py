"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty leaves few weights that aren't zero, so that the model
is small enough to send to every task. A feature counts once in a text, however
long the text is.

Nulls and odd rows: a null text counts as empty and gets the score of a text
without features; repeated rows get equal scores; without labels of both kinds
all scores are 0.5 or the one kind's label; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.labelled import held_out, training_texts

WORD = re.compile(r"\w+")
STEM_LETTERS = (4, 5)
FEATURE_BITS = 20
TOXIC_SCORE = 0.7
HELD_OUT = (3, 1)

ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0
PASSES = 4
REMEMBERED_WORDS = 250_000


class WordHashes(dict):
    """Remembers the 64-bit hash of each word."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode())
        return value


def features(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Hashed words, pairs of neighbours, and pairs with one word between, in any order and number.

    Words also count by their first letters, so that inflected forms share what is learned.
    """
    words = WORD.findall(text.lower())
    different = set(words)
    stems = [f"{word[:letters]}*" for letters in STEM_LETTERS for word in different]
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    beginnings = np.fromiter(map(hashes.__getitem__, stems), dtype=np.uint64, count=len(stems))
    grams = [h * np.uint64(0x9E3779B97F4A7C15), beginnings * np.uint64(0x9E3779B97F4A7C15)]
    for distance, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        grams.append((h[:-distance] * np.uint64(factor) ^ (h[distance:] >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight and their weights; the last feature is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    unique = [(np.append(np.unique(found), size - 1), label) for found, label in examples]
    toxic = sum(label for _, label in unique)
    # Both labels weigh the same in sum.
    weight = (1.0, max(1.0, (len(unique) - toxic) / max(toxic, 1)))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(unique)):
            at, label = unique[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * weight[label]
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope**2
    w = weights(slice(None))
    kept = np.flatnonzero(w)
    return kept, w[kept]


def fit_on(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on (text, label) rows in one task, as their number is bounded; only the weights come back."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, examples = WordHashes(), []
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                examples.append((np.unique(features(text or "", hashes)), label))
        found, weights = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(weights)], names=["feature", "weight"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    model = ordered.mapInArrow(train, "feature long, weight double").toPandas()
    return model["feature"].to_numpy(dtype=np.int64), model["weight"].to_numpy(dtype=float)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[shared.value[0]] = shared.value[1]
        hashes = WordHashes()
        for batch in batches:
            sums = []
            for text in batch.column(1).to_pylist():
                found = features(text or "", hashes)
                sums.append(weights[-1] + weights[np.unique(found[weights[found] != 0])].sum())
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_on(training_texts(docs, labels, "toxic", *HELD_OUT))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
