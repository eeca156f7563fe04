"""Quality scores by a small network over random-indexing word vectors.

Every token has a fixed sparse random index vector. A token's word vector is
the sum of the index vectors of its neighbours, over the whole corpus. A text
is the mean of its tokens' normalised word vectors. A network with two layers,
fitted on labelled texts, turns it into a probability, which a temperature,
fitted on texts that the network has not seen, calibrates.

Nulls and odd rows: a null text counts as empty and is scored as the zero
vector; repeated rows get equal scores; without labels all scores are 0.5; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.labelled import held_out, training_texts
from staywise.llm.toxicity import WordHashes

TOKEN = re.compile(r"\w+|[^\w\s]+")
# Word vectors, by hash of the token, and their size.
VECTORS, SIZE = 1 << 14, 32
NEIGHBOURS = (1, 2)
INDEX_VALUES = 2
BLOCK = 256

HIDDEN = 16
STEPS = 600
RATE, DECAY = 0.02, 1e-4
GOOD_SCORE = 0.7
HELD_OUT = (4, 2)


def token_numbers(text: str, hashes: dict[str, int]) -> np.ndarray:
    tokens = TOKEN.findall(text)
    h = np.fromiter(map(hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    return (h % np.uint64(VECTORS)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the values in each token's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, SIZE, (VECTORS, INDEX_VALUES)), random.choice([-1.0, 1.0], (VECTORS, INDEX_VALUES))


def neighbour_sums(texts: list[np.ndarray]) -> np.ndarray:
    """Sum of the neighbours' index vectors for each token of the texts."""
    places, signs = index_vectors()
    tokens, neighbours = [], []
    for text in texts:
        for distance in NEIGHBOURS:
            tokens += [text[:-distance], text[distance:]]
            neighbours += [text[distance:], text[:-distance]]
    if not tokens:
        return np.zeros((VECTORS, SIZE))
    token, neighbour = np.concatenate(tokens), np.concatenate(neighbours)
    sums = np.zeros(VECTORS * SIZE)
    for k in range(INDEX_VALUES):
        sums += np.bincount(token * SIZE + places[neighbour, k], signs[neighbour, k], VECTORS * SIZE)
    return sums.reshape(VECTORS, SIZE)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors (as bytes) of each block of tokens."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[block] = sums.get(block, 0.0) + np.frombuffer(content)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Normalised word vectors from all texts of ``docs``; their number and size are fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sums = WordHashes(), np.zeros((VECTORS, SIZE))
        for batch in batches:
            held, words = [], 0
            for text in batch.column(0).to_pylist():
                held.append(token_numbers(text or "", hashes))
                words += len(held[-1])
                if words > 500_000:
                    sums += neighbour_sums(held)
                    held, words = [], 0
            sums += neighbour_sums(held)
        blocks = sums.reshape(-1, BLOCK * SIZE)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "sums"])

    schema = "block int, sums binary"
    parts = docs.select("text").mapInArrow(count, schema)
    vectors = np.zeros((VECTORS // BLOCK, BLOCK * SIZE))
    for block, content in parts.repartition("block").mapInArrow(_added, schema).collect():
        vectors[block] = np.frombuffer(content)
    vectors = vectors.reshape(VECTORS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def text_vector(text: str, vectors: np.ndarray, hashes: dict[str, int]) -> np.ndarray:
    numbers = token_numbers(text, hashes)
    if not len(numbers):
        return np.zeros(SIZE, dtype=np.float32)
    return np.bincount(numbers, minlength=VECTORS).astype(np.float32) @ vectors / len(numbers)


class Network:
    """Two layers and a temperature; gives the probability of label 1."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        self.temperature = 1.0
        random = np.random.default_rng(3)
        self.centre = inputs.mean(axis=0) if len(inputs) else np.zeros(SIZE)
        self.spread = inputs.std(axis=0) + 1e-3 if len(inputs) else np.ones(SIZE)
        self.layers = [random.normal(0, SIZE**-0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        if len(inputs):
            fitted = np.arange(len(inputs)) % 5 > 0
            self._fit(inputs[fitted], labels[fitted])
            self._calibrate(inputs[~fitted], labels[~fitted])

    def _logits(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = (inputs - self.centre) / self.spread
        hidden = np.tanh(scaled @ self.layers[0] + self.layers[1])
        return scaled, hidden, hidden @ self.layers[2] + self.layers[3]

    def _fit(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Adam on all examples at once, both labels weighing the same in sum."""
        positive = max(labels.mean(), 1e-9) if len(labels) else 0.5
        weight = np.where(labels == 1, 0.5 / positive, 0.5 / max(1 - positive, 1e-9)) / max(len(labels), 1)
        first, second = ([np.zeros_like(x) for x in self.layers] for _ in range(2))
        for step in range(1, STEPS + 1):
            scaled, hidden, logits = self._logits(inputs)
            slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * weight
            back = np.outer(slope, self.layers[2]) * (1 - hidden**2)
            for i, gradient in enumerate([scaled.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]):
                gradient = gradient + DECAY * self.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.999 * second[i] + 0.001 * gradient**2
                self.layers[i] = self.layers[i] - RATE * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """The temperature with the least log loss on texts that the layers weren't fitted on."""
        logits = self._logits(inputs)[2]
        signed = np.where(labels == 1, logits, -logits)
        choices = np.geomspace(0.25, 8, 41)
        self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -signed / t).sum()))

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(inputs)[2] / self.temperature, -30, 30)))


def _vectors_of(batch: pa.RecordBatch, place: int, vectors: np.ndarray, hashes: dict[str, int]) -> np.ndarray:
    found = [text_vector(text or "", vectors, hashes) for text in batch.column(place).to_pylist()]
    return np.array(found, dtype=np.float32).reshape(-1, SIZE)


def quality_scores(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, learned from the (text, label) rows of ``sample``."""
    shared = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def vectorised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = _vectors_of(batch, 0, shared.value, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in found], pa.binary()), batch.column(1)], names=["vector", "label"])

    rows = sorted(map(tuple, sample.mapInArrow(vectorised, "vector binary, label int").collect()))
    order = np.random.default_rng(5).permutation(len(rows))
    inputs = np.array([np.frombuffer(rows[i][0], dtype=np.float32) for i in order], dtype=float).reshape(-1, SIZE)
    network = Network(inputs, np.array([rows[i][1] for i in order], dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            scores = network.score(_vectors_of(batch, 1, shared.value, hashes))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_scores(docs, training_texts(docs, labels, "quality", *HELD_OUT)).select(
        "doc_id", held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
