"""Alignment of two tokenizers' tokens over the bytes of each document.

The tokens of the byte-level vocabulary (A) and of the SentencePiece model (B)
cover the same bytes, a space and the text. Places where tokens of both end cut
them into groups; within a group, tokens that share bytes are linked.

Neither tokenizer joins a word with the next space. Each task therefore aligns
every distinct word once and describes a document as a list of words. Words are
numbered anew for each part of the documents, so that a part's table of words
stays small.

A long document is cut into ranges of bytes, which different tasks align. A
range knows the tokens that end in it. Those up to its first common end and after
its last one stay open; all between are closed groups. Such fragments form a monoid:
where two meet, the open tokens of both sides join, and a tree of Spark
aggregations reduces them to the whole document.

How many documents link a pair of ids is summed over all parts, and every part
gets the sums of its own pairs back.

Nulls and odd rows: null and empty texts, and texts that the model would change,
have no tokens; repeated rows count each; a null doc_id is kept; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.byte_tokens import load_byte_tokens
from staywise.sources.storage import pin

# A word with the spaces before it. White space of other kinds binds it to the next one.
WORD = re.compile(r" *\S*(?:[^\S ]\s*\S*)*")
# A space after a word, where any text can be cut.
CUT = re.compile(r"(?<=\S) ")
# Characters from which on a document is aligned in ranges, and the size of these.
RANGE_CHARS = 1 << 16
# Different words that a part can number, and all words after which a new part begins.
PART_WORDS, PART_LENGTH = 1 << 16, 1 << 22
# Neighbouring fragments that are composed at a time.
FAN_IN = 8

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# Rows are of three kinds: documents as words of their part; parts; and ranges of long documents.
FIELDS = [("doc_id", pa.int64()), ("part", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("groups_sha256", pa.string()),
          ("words", pa.binary()), ("starts", pa.binary()), ("links", pa.binary()), ("pairs", pa.binary()), ("holders", pa.binary()),
          ("row", pa.int64()), ("range", pa.int64()), ("text", pa.string()), ("low", pa.int64()), ("high", pa.int64())]
FRAGMENT_FIELDS = [("doc_id", pa.int64()), ("row", pa.int64()), ("range", pa.int64()), ("valid", pa.bool_()), ("closed", pa.bool_()),
                   *[(name, pa.int64()) for name in COUNTS], ("groups", pa.binary()), ("links", pa.binary()),
                   *[(name, pa.binary()) for name in ("first_a", "first_b", "last_a", "last_b")]]
SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}


def _schema(fields: list) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in fields)


def _batch(rows: list[dict], fields: list = FIELDS) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))


class Aligned(NamedTuple):
    groups: np.ndarray  # texts of all ids with the signs after them, in the order of groups
    group_ends: np.ndarray  # byte at which each group ends
    group_texts: np.ndarray  # ids in each group and all before it
    links: np.ndarray  # pairs of ids, A in the upper half
    link_ends: np.ndarray  # byte at which the A token of each link ends


def _sum_before(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


class Tokenizers:
    """Both tokenizers, with the bytes that their tokens stand for."""

    def __init__(self, tokenizer_dir: str) -> None:
        self.a = load_byte_tokens(tokenizer_dir)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
        size = self.b.get_piece_size()
        self.pieces = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(size)))
        ]
        self.lengths = np.array(list(map(len, self.pieces)))
        numbers = range(max(size, len(self.a.lengths)))
        self.signed = {sign: np.array([f"{i}{sign}" for i in numbers], dtype=object) for sign in ",|;"}

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers for texts that begin with a space, and whether B leaves their bytes as they are."""
        a = [self.a.encode(text, special_tokens=False).astype(np.int64) for text in texts]
        b = self.b.encode([text[1:] for text in texts], num_threads=1)
        # Without any text, the model doesn't put its space in front.
        b = [ids or [self.b.piece_to_id("▁")] for ids in b]
        same = [b"".join([self.pieces[i] for i in ids]) == text.encode() for ids, text in zip(b, texts)]
        return a, [np.array(ids, dtype=np.int64) for ids in b], np.array(same, dtype=bool)

    def align(self, a: np.ndarray, b: np.ndarray) -> Aligned:
        """Groups and links of tokens that cover the same bytes."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.lengths[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        texts = np.empty(len(a) + len(b), dtype=object)
        at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        texts[at_a], texts[at_b] = self.signed[","][a], self.signed[","][b]
        last_a, last_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        texts[at_a[last_a]], texts[at_b[last_b]] = self.signed["|"][a[last_a]], self.signed[";"][b[last_b]]
        first = np.searchsorted(b_ends, a_ends - self.a.lengths[a], side="right")
        partners = np.searchsorted(b_ends - self.lengths[b], a_ends) - first
        which = np.repeat(first - _sum_before(partners), partners) + np.arange(partners.sum())
        return Aligned(texts, ends, at_b[last_b] + 1, np.repeat(a, partners) << 16 | b[which], np.repeat(a_ends, partners))


@lru_cache(maxsize=1)
def load_tokenizers(tokenizer_dir: str) -> Tokenizers:
    return Tokenizers(tokenizer_dir)


class Part:
    """Words of some documents of a task, numbered as they come, with their links."""

    def __init__(self, tokenizers: Tokenizers, number: int) -> None:
        self.tokenizers, self.number = tokenizers, number
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts = np.empty((0, len(COUNTS)), dtype=np.int64)
        self.same = np.empty(0, dtype=bool)
        self.links = np.empty(0, dtype=np.int64)
        self.held: list[np.ndarray] = []
        self.length = 0

    def _learn(self, words: list[str]) -> None:
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if not new:
            return
        a, b, same = self.tokenizers.encode(new)
        # Words that B changes have no tokens; the others follow each other without a gap.
        kept = np.flatnonzero(same)
        counts = np.zeros((len(new), len(COUNTS)), dtype=np.int64)
        texts = [""] * len(new)
        if len(kept):
            aligned = self.tokenizers.align(np.concatenate([a[i] for i in kept]), np.concatenate([b[i] for i in kept]))
            ends = np.cumsum([len(new[i].encode()) for i in kept])
            groups = np.searchsorted(aligned.group_ends, ends, side="right")
            links = np.searchsorted(aligned.link_ends, ends, side="right")
            counts[kept] = np.stack([[len(a[i]) for i in kept], [len(b[i]) for i in kept],
                                     np.diff(groups, prepend=0), np.diff(links, prepend=0)], axis=1)
            bounds = [0, *aligned.group_texts[groups - 1].tolist()]
            for i, start, stop in zip(kept.tolist(), bounds, bounds[1:]):
                texts[i] = "".join(aligned.groups[start:stop])
            self.links = np.concatenate([self.links, aligned.links])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.texts += texts
        self.counts, self.same = np.concatenate([self.counts, counts]), np.concatenate([self.same, same])

    def describe(self, texts: list[str]) -> list[dict]:
        """The row of each text, none of which is empty."""
        split = [WORD.findall(" " + text)[:-1] for text in texts]
        self._learn([word for words in split for word in words])
        numbers = [np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words)) for words in split]
        lengths = np.array(list(map(len, numbers)))
        words, starts = np.concatenate(numbers), _sum_before(lengths)
        same = np.logical_and.reduceat(self.same[words], starts)
        counts = np.add.reduceat(self.counts[words], starts)
        rows = []
        for i, own in enumerate(numbers):
            row = {"part": self.number, **dict.fromkeys(COUNTS, 0), "groups_sha256": "", "words": b""}
            if same[i]:
                groups = "".join([self.texts[word] for word in own.tolist()])[:-1]
                row |= dict(zip(COUNTS, counts[i].tolist())) | {
                    "groups_sha256": hashlib.sha256(groups.encode()).hexdigest(),
                    "words": own.astype("<u2").tobytes()}
            rows.append(row)
        # Each pair counts once per document, however often its words have it.
        document = np.repeat(np.where(same, np.arange(len(texts)), -1), lengths)
        owned = np.unique(document[document >= 0] << 32 | words[document >= 0])
        word = owned & 0xFFFFFFFF
        n = self.counts[word, 3]
        which = np.repeat(_sum_before(self.counts[:, 3])[word] - _sum_before(n), n) + np.arange(n.sum())
        self.held.append((np.unique(np.repeat(owned >> 32, n) << 32 | self.links[which]) & 0xFFFFFFFF).astype(np.uint32))
        self.length += len(words)
        return rows

    def close(self) -> list[dict]:
        """The part's words as positions in its list of pairs, and how many of its documents hold each pair."""
        if not self.held:
            return []
        pairs, holders = np.unique(np.concatenate(self.held), return_counts=True)
        # Pairs of words that only invalid documents have are never asked for.
        links = np.minimum(np.searchsorted(pairs, self.links), max(0, len(pairs) - 1))
        return [_part_row(self.number, _sum_before(self.counts[:, 3]), links, pairs, holders)]


def _part_row(number: int, starts, links, pairs, holders) -> dict:
    packed = {"starts": starts, "links": links, "pairs": pairs, "holders": holders}
    return {"part": number} | {name: np.asarray(values).astype("<u4").tobytes() for name, values in packed.items()}


def _ranges(text: str) -> Iterator[dict]:
    """A long text in ranges of RANGE_CHARS, each with the words that it cuts as a whole.

    ``low`` and ``high`` are the range's bounds within these words, in bytes. A
    word longer than a range isn't cut.
    """
    text = " " + text
    cuts = [(0, 0, 0)]  # place, and start and end of the word around it
    for cut in range(RANGE_CHARS, len(text), RANGE_CHARS):
        start = text.rfind(" ", 0, cut + 1)
        while start and text[start - 1].isspace() and cut - start <= RANGE_CHARS:
            start = text.rfind(" ", 0, start)
        after = CUT.search(text, cut + 1, cut + RANGE_CHARS)
        stop = after.start() if after else len(text)
        if max(cut - start, stop - cut) <= RANGE_CHARS:
            cuts.append((cut, start, stop))
    cuts.append((len(text), 0, len(text)))
    for n, ((low, start, _), (high, _, stop)) in enumerate(zip(cuts, cuts[1:])):
        offset = len(text[start:low].encode())
        yield {"range": n, "text": text[start:stop], "low": offset, "high": offset + len(text[low:high].encode())}


def _groups_of(texts: list[tuple]) -> Iterator[list[tuple]]:
    """(doc_id, text) of few documents at a time, so that their words fit into one part."""
    held, size = [], 0
    for row in texts:
        if held and size + len(row[1]) > PART_WORDS:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[1])
    if held:
        yield held


def _describe(tokenizer_dir: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        part, long_rows = Part(load_tokenizers(tokenizer_dir), first), 0
        for batch in batches:
            texts = [(i, text or "") for i, text in zip(*(column.to_pylist() for column in batch.columns))]
            made = [{"doc_id": i, "part": part.number, **dict.fromkeys(COUNTS, 0), "groups_sha256": "", "words": b""}
                    for i, text in texts if not text]
            for i, text in texts:
                if len(text) > RANGE_CHARS:
                    made += [{"doc_id": i, "row": first + long_rows} | found for found in _ranges(text)]
                    long_rows += 1
            yield _batch(made)
            for group in _groups_of([row for row in texts if 0 < len(row[1]) <= RANGE_CHARS]):
                most = sum(text.count(" ") + 1 for _, text in group)
                if len(part.known) + most > PART_WORDS or part.length > PART_LENGTH:
                    yield _batch(part.close())
                    part = Part(part.tokenizers, part.number + 1)
                yield _batch([{"doc_id": i} | row for (i, _), row in zip(group, part.describe([text for _, text in group]))])
        yield _batch(part.close())

    return rows


def fragment(tokenizers: Tokenizers, text: str, low: int, high: int) -> dict:
    """The tokens of ``text`` that end after byte ``low`` and up to ``high``."""
    (a,), (b,), same = tokenizers.encode([text])
    if not same[0]:
        return {"valid": False, "closed": False, **dict.fromkeys(COUNTS, 0)} | dict.fromkeys(
            ("groups", "links", "first_a", "first_b", "last_a", "last_b"), b"")
    a_ends, b_ends = np.cumsum(tokenizers.a.lengths[a]), np.cumsum(tokenizers.lengths[b])
    ours_a, ours_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
    a, a_ends, b, b_ends = a[ours_a], a_ends[ours_a], b[ours_b], b_ends[ours_b]
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # A range that begins with a word has nothing open at its start.
    whole = [0] * (low == 0) + ends.tolist() or [high]
    first, last = whole[0], whole[-1]
    inner = tokenizers.align(a[(a_ends > first) & (a_ends <= last)], b[(b_ends > first) & (b_ends <= last)])
    return {
        "valid": True, "closed": low == 0 or len(ends) > 0, "n_a": len(a), "n_b": len(b), "n_groups": len(inner.group_ends),
        "n_links": len(inner.links), "groups": "".join(inner.groups).encode(), "links": inner.links.astype("<u4").tobytes(),
        **{name: ids[kept].astype("<u4").tobytes() for name, ids, kept in (
            ("first_a", a, a_ends <= first), ("first_b", b, b_ends <= first), ("last_a", a, a_ends > last), ("last_b", b, b_ends > last))},
    }


def compose(tokenizers: Tokenizers, left: dict, right: dict) -> dict:
    """The fragment of two neighbouring ranges."""
    joined = {"valid": left["valid"] and right["valid"], "closed": left["closed"] or right["closed"],
              "n_a": left["n_a"] + right["n_a"], "n_b": left["n_b"] + right["n_b"]}
    open_left, open_right = ("last" if left["closed"] else "first"), "first"
    meeting = {side: left[f"{open_left}_{side}"] + right[f"{open_right}_{side}"] for side in "ab"}
    outer = {f"{place}_{side}": piece[f"{place}_{side}"] for place, piece in (("first", left), ("last", right)) for side in "ab"}
    groups, links, n_groups = b"", b"", 0
    if left["closed"] and right["closed"]:
        a, b = (np.frombuffer(meeting[side], dtype="<u4").astype(np.int64) for side in "ab")
        if joined["valid"] and len(a):
            met = tokenizers.align(a, b)
            groups, links, n_groups = "".join(met.groups).encode(), met.links.astype("<u4").tobytes(), len(met.group_ends)
    elif left["closed"]:
        outer |= {f"last_{side}": meeting[side] for side in "ab"}
    else:
        outer |= {f"first_{side}": meeting[side] for side in "ab"}
    links = left["links"] + links + right["links"]
    return joined | outer | {"groups": left["groups"] + groups + right["groups"], "links": links,
                             "n_groups": left["n_groups"] + n_groups + right["n_groups"], "n_links": len(links) // 4}


def _reduced(ranges: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Long documents as rows and parts of their own, from the rows of their ranges."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = fragment(load_tokenizers(tokenizer_dir), row["text"], row["low"], row["high"])
                yield _batch([{name: row[name] for name in ("doc_id", "row", "range")} | found], FRAGMENT_FIELDS)

    def composed(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["range"])
        whole = rows[0]
        for row in rows[1:]:
            whole = compose(load_tokenizers(tokenizer_dir), whole, row)
        whole |= {name: rows[0][name] for name in ("doc_id", "row")} | {"range": rows[0]["range"] // FAN_IN}
        return pa.Table.from_pylist([whole], schema=pa.schema(FRAGMENT_FIELDS))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # A part of its own, in which all links are those of one word. Its number differs from those of other parts.
                number = -1 - row["row"]
                made = {"doc_id": row["doc_id"], "part": number, **dict.fromkeys(COUNTS, 0), "groups_sha256": "", "words": b""}
                links = np.frombuffer(row["links"], dtype="<u4")
                if row["valid"]:
                    made |= {name: row[name] for name in COUNTS} | {
                        "groups_sha256": hashlib.sha256(row["groups"][:-1]).hexdigest(), "words": np.zeros(1, "<u2").tobytes()}
                    pairs, which = np.unique(links, return_inverse=True)
                    yield _batch([made, _part_row(number, [0], which, pairs, np.ones(len(pairs)))])
                else:
                    yield _batch([made])

    text = ranges.select("doc_id", "row", "range", "text", "low", "high").repartition("row", "range")
    found = pin(text.mapInArrow(fragments, _schema(FRAGMENT_FIELDS)))
    left = found.agg(F.max("range")).first()[0]
    while left:
        found = pin(found.groupBy("row", F.floor(F.col("range") / FAN_IN)).applyInArrow(composed, _schema(FRAGMENT_FIELDS)))
        left //= FAN_IN
    return found.mapInArrow(documents, _schema(FIELDS))


def _held_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, pairs, holders in zip(*(column.to_pylist() for column in batch.columns)):
            pairs = np.frombuffer(pairs, dtype="<u4").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), part)), pa.array(pairs), pa.array(np.frombuffer(holders, dtype="<u4").astype(np.int64))],
                names=["part", "pair", "holders"])


def _scored(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """Documents of one part with the sums of their links' counts."""
    is_part = rows["starts"].is_valid()
    documents = rows.filter(pc.invert(is_part))
    totals = np.zeros((documents.num_rows, 2), dtype=np.int64)
    described = rows.filter(is_part).to_pylist()
    if described and sums.num_rows:
        starts, links = (np.frombuffer(described[0][name], dtype="<u4").astype(np.int64) for name in ("starts", "links"))
        order = np.argsort(sums["pair"].to_numpy())
        values = np.stack([sums["best"].to_numpy().astype(np.int64), sums["documents"].to_numpy()], axis=1)[order]
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values[links], axis=0)])
        of_word = np.diff(before[np.append(starts, len(links))], axis=0)
        for i, words in enumerate(documents["words"].to_pylist()):
            if words:
                totals[i] = of_word[np.frombuffer(words, dtype="<u2")].sum(axis=0)
    result = documents.select(["doc_id", *COUNTS, "groups_sha256"])
    return result.append_column("n_best", pa.array(totals[:, 0])).append_column("count_sum", pa.array(totals[:, 1]))


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): tokens, groups and links, and how common the links are.

    A pair of ids counts as often as documents link it. ``n_best`` are the links
    whose pair is the most common one of its A id, ``count_sum`` adds the counts
    of all links. ``tokenizer_dir`` holds both vocabularies and defaults to
    TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    made = pin(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe(folder), _schema(FIELDS)))
    ranges = made.where("range IS NOT NULL")
    kept = ("doc_id", "part", *COUNTS, "groups_sha256", "words", "starts", "links", "pairs", "holders")
    rows = made.where("range IS NULL").select(*kept)
    if not ranges.isEmpty():
        rows = rows.unionByName(pin(_reduced(ranges, folder)).select(*kept))
    held = pin(rows.where("starts IS NOT NULL").select("part", "pairs", "holders").mapInArrow(
        _held_pairs, "part long, pair long, holders long"))
    counts = pin(held.groupBy("pair").agg(F.sum("holders").alias("documents")))
    a_id = F.shiftright("pair", 16)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    judged = pin(counts.join(highest, a_id == F.col("a_id")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))
    sums = held.select("part", "pair").join(judged, "pair").select("part", "pair", "documents", "best")
    result = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", groups_sha256 string, n_best long, count_sum long"
    needed = rows.select("doc_id", "part", *COUNTS, "groups_sha256", "words", "starts", "links")
    return needed.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(_scored, result)


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies match in every document."""
    found = aligned_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
