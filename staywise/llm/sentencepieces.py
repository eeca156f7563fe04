"""SentencePiece encoding that keeps the place of every piece in the original text.

A text is first normalised: at each position, the longest entry of the model's
character map that fits is replaced, and every byte of the result remembers
which byte of the original it came from. The pieces of the normalised text are
then projected back through this alignment to spans of original bytes.

Pieces hold spaces only at their start. Merges therefore never cross from a
word into the next space, and words can be encoded one by one and remembered.

Nulls and odd rows: a null text counts as empty and has no pieces; repeated
rows are encoded each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words that a task remembers before it starts anew.
REMEMBERED_WORDS = 250_000

PIECES_SCHEMA = "doc_id long, ids array<int>, starts array<long>, ends array<long>"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"


class Encoded(NamedTuple):
    ids: np.ndarray
    starts: np.ndarray  # first original byte of each piece
    ends: np.ndarray


class CharacterMap:
    """The compiled map of a model: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4 if size else 0).tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``start``."""
        found, units = None, self.units
        node = self._child(units[0], 0)
        for at in range(start, len(text)):
            node ^= text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:
                break
            node = self._child(unit, node)
            if unit >> 8 & 1:
                place = units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.replacements[place:self.replacements.index(0, place)]
        return found

    @staticmethod
    def _child(unit: int, node: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


def align(text: bytes, characters: CharacterMap) -> tuple[bytes, np.ndarray]:
    """``text`` with the character map applied, and the original byte of each byte and of the end."""
    if not characters.units:
        return text, np.arange(len(text) + 1)
    parts, origins, at = [], [], 0
    while at < len(text):
        found = characters.longest(text, at)
        if found is None:
            first = text[at]
            width = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            found = width, text[at:at + width]
        parts.append(found[1])
        origins += [at] * len(found[1])
        at += found[0]
    return b"".join(parts), np.array([*origins, at])


class Encoder:
    """Encodes texts as the model does, without begin and end ids."""

    def __init__(self, model_path: str) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_path)
        model = model_format.ModelProto.FromString(self.pieces.serialized_model_proto())
        if model.normalizer_spec.remove_extra_whitespaces or not model.normalizer_spec.add_dummy_prefix:
            raise ValueError("only models that add a space in front and keep all others are supported")
        if any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces):
            raise ValueError("a piece of the model has a space after other characters")
        self.characters = CharacterMap(model.normalizer_spec.precompiled_charsmap)
        self.lengths = np.array([
            1 if piece.type == model_format.ModelProto.SentencePiece.BYTE else len(piece.piece.encode())
            for piece in model.pieces
        ])
        self.space = self.pieces.piece_to_id(SPACE)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        # The model puts one space in front of what it encodes.
        for word, ids in zip(new, self.pieces.encode([word[1:] for word in new], num_threads=1)):
            self.known[word] = np.array(ids or [self.space], dtype="<i4").tobytes()

    def encode(self, text: str) -> Encoded:
        if not text:
            return Encoded(*[np.empty(0, dtype=np.int64)] * 3)
        normal, origin = align(text.encode(), self.characters)
        words = WORD.findall(SPACE + normal.decode().replace(" ", SPACE))
        try:
            ids = b"".join([self.known[word] for word in words])
        except KeyError:
            self._learn(words)
            ids = b"".join([self.known[word] for word in words])
        ids = np.frombuffer(ids, dtype="<i4")
        # Written out, a space takes three bytes; the first one is not in the text.
        values = np.frombuffer(normal, dtype=np.uint8)
        written = np.concatenate([[0, 0, 0], np.repeat(np.arange(len(values)), np.where(values == 32, 3, 1)), [len(values)]])
        bounds = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        places = origin[written[bounds]]
        return Encoded(ids, places[:-1], places[1:])


@lru_cache(maxsize=1)
def load_encoder(model_path: str) -> Encoder:
    return Encoder(model_path)


def _model_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the ids of its pieces and their spans of original bytes.

    ``tokenizer_dir`` holds the model and defaults to TOKENIZER_DIR.
    """
    path = _model_path(tokenizer_dir)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            encoded = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ids, starts, ends = zip(*encoded) if encoded else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                 *[pa.array(places, pa.list_(pa.int64())) for places in (starts, ends)]],
                names=["doc_id", "ids", "starts", "ends"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES_SCHEMA)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and the text that the ids of each row of ``encoded`` stand for."""
    path = _model_path(tokenizer_dir)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            decoded = [encoder.pieces.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, text string")


def piece_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    The ids are digested where they are made, as lists of all ids would take
    more room than the texts. ``covered_bytes`` is the length of the original
    text that the pieces' spans cover.
    """
    path = _model_path(None)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        decimal = np.array([str(i) for i in range(encoder.pieces.get_piece_size())], dtype=object)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids, starts, ends = encoder.encode(text or "")
                decoded = encoder.pieces.decode(ids.tolist()) if len(ids) else ""
                rows.append((
                    len(ids), hashlib.sha256(",".join(decimal[ids]).encode()).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest(), int((ends - starts).sum()),
                ))
            counts, id_digests, text_digests, covered = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string()), pa.array(covered, pa.int64())],
                names=[column.split()[0] for column in DIGEST_SCHEMA.split(", ")],
            )

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, DIGEST_SCHEMA)
