"""Packing of tokenised documents into training sequences by bin completion.

A document's tokens end with a separator. Documents longer than a sequence are
cut into full pieces, where the first may be shorter; all other documents stay
whole. Only the number of pieces of each length matters for how well they fill
sequences, and there are no more lengths than a sequence has tokens. The plan
is made from these counts: branch and bound over the undominated fillings
around the longest piece left and over how often each is repeated, until no
plan can have fewer sequences or a fixed number of steps is used up. The pieces
themselves never leave the executors; each finds its place from its rank among
those of equal length.

Nulls and odd rows: a null text counts as empty and takes one separator token;
repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm.byte_tokens import load_byte_tokens
from staywise.sources.storage import pin

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# Nodes that the search for one filling may visit before it takes the best found.
SEARCH_NODES = 1000
# Steps that the search for a packing with fewer sequences may take: some ten seconds.
SEARCH_STEPS = 10_000

# Bits of a packed (length, rank) key that hold the rank.
RANK_BITS = 48

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long"
PIECE_COLUMNS = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]


def cut(length: int, limit: int = SEQUENCE_TOKENS) -> list[int]:
    """Bounds of a document's pieces: full ones, after a first one that takes the rest."""
    return [0, *range(length % limit or limit, length + 1, limit)] if length > limit else [0, length]


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document of (doc_id, text), with a checksum of their token ids.

    ``part`` is the task's part of the table, ``number`` counts its pieces of the same length.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_byte_tokens(tokenizer_dir)
        end = np.array([SEPARATOR], dtype="<u4")
        part, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.concatenate([vocabulary.encode(text or ""), end]).astype("<u4")
                bounds = cut(len(ids), limit)
                for n, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    length = stop - start
                    rows.append((doc_id, n, start, length, zlib.crc32(ids[start:stop].tobytes()), part, seen[length]))
                    seen[length] += 1
            types = [pa.int32() if name == "piece" else pa.int64() for name in PIECE_COLUMNS]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=PIECE_COLUMNS
            )

    return docs.mapInArrow(pieces, PIECE_SCHEMA)


def reachable(counts: np.ndarray, lengths: list[int], space: int) -> list[int]:
    """Sums up to ``space`` that the first 0, 1, 2, ... of ``lengths`` can make, as the bits of a number each."""
    sums, mask = [1], (2 << space) - 1
    for length in lengths:
        now, more, step = sums[-1], min(int(counts[length]), space // length), 1
        while more:
            step = min(step, more)
            now |= now << step * length
            more -= step
            step *= 2
        sums.append(now & mask)
    return sums


def complete_bin(counts: np.ndarray, space: int) -> list[int]:
    """Lengths that fill ``space`` as far as pieces allow, by branch and bound.

    ``counts[n]`` pieces have length n. The first descent is best fit: always
    the longest piece that fits. A branch ends once its waste can't fall below
    the best filling's: what is left is smaller than the shortest piece. A
    shorter piece in place of a longer one that also fits is dominated unless
    the rest fills its place, so branches go from longer to shorter pieces.
    """
    lengths = np.flatnonzero(counts)[::-1]
    if not len(lengths):
        return []
    # The next length in stock at or below each number.
    fits = np.zeros(space + 1, dtype=np.int64)
    in_stock = lengths[lengths <= space]
    fits[in_stock] = in_stock
    fits = np.maximum.accumulate(fits).tolist()
    shortest = int(lengths[-1])
    best: list[int] = []
    least, nodes = space, 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(space, space, ())]
    while stack and least and nodes < SEARCH_NODES:
        left, longest, chosen = stack.pop()
        nodes += 1
        if left < least:
            least, best = left, list(chosen)
        piece = fits[min(left, longest)]
        if left < shortest or not piece:
            continue
        if piece > 1:
            stack.append((left, piece - 1, chosen))
        if chosen.count(piece) < counts[piece]:
            stack.append((left - piece, piece, (*chosen, piece)))
    return best


def _smeared(bits: int, width: int) -> int:
    """``bits``, each also set at the next ``width`` places."""
    done = 0
    while done < width:
        step = min(done + 1, width - done)
        bits |= bits << step
        done += step
    return bits


def undominated_fillings(counts: np.ndarray, space: int, steps: Iterator[int]) -> Iterator[list[int]]:
    """All fillings of ``space`` worth a try, the fullest first, for as long as there are ``steps``.

    A filling is dominated if a piece left over could take the place of one or
    more of its pieces that are together no longer, or fits in beside them:
    whatever is packed after it can be packed after the other one too.
    """
    lengths = np.flatnonzero(counts[:space + 1]).tolist()
    sums = reachable(counts, lengths, space)
    stock = sum(1 << length for length in lengths)
    for waste in range(space + 1):
        if not sums[-1] >> (space - waste) & 1:
            continue
        # What is left to fill, lengths to choose from, pieces chosen, lengths left over, and
        # sums of one and of several of the chosen pieces.
        stack = [(space - waste, len(lengths), (), stock, 0, 0)]
        while stack:
            if next(steps, None) is None:
                return
            left, n, chosen, over, one, several = stack.pop()
            if not left:
                if not over & ((2 << waste) - 2):
                    yield list(chosen)
                continue
            n = min(n, bisect_right(lengths, left))
            if not sums[n] >> left & 1:
                continue
            piece = lengths[n - 1]
            stack.append((left, n - 1, chosen, over, one, several))
            used = chosen.count(piece) + 1
            if used > counts[piece]:
                continue
            if used == counts[piece]:
                over &= ~(1 << piece)
            several |= (one | several) << piece
            one |= 1 << piece
            if not over & (_smeared(several, waste) | (_smeared(one << 1, waste - 1) if waste else 0)):
                stack.append((left - piece, n, (*chosen, piece), over, one, several))


def fewest_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence need one each. For every least length, the
    shorter half's pieces from there on must fit beside those long ones that
    leave as much room, or need further sequences.
    """
    limit = len(counts) - 1
    half = limit // 2
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(limit + 1))
    least = np.arange(1, half + 2)
    longest = np.maximum(limit - least, half)
    room = (pieces[longest] - pieces[half]) * limit - (tokens[longest] - tokens[half])
    more = -((room - tokens[half] + tokens[least - 1]) // limit)
    return int(pieces[-1] - pieces[half] + max(0, more.max()))


class Run(NamedTuple):
    """A filling that ``times`` successive sequences have, after those of the runs before."""

    before: Run | None
    filling: list[int]
    times: int
    sequences: int  # with all before


def _times(left: np.ndarray, filling: list[int]) -> int:
    sizes, uses = np.unique(filling, return_counts=True)
    return int((left[sizes] // uses).min())


def _choice(left: np.ndarray, rank: int, steps: Iterator[int]) -> tuple[list[int], int] | None:
    """The filling around the longest piece left, and its repeats, that are tried at place ``rank``.

    Better fillings and more repeats come first. Repeats are halved down to
    one; as a filling can be chosen again, that allows for every number.
    """
    longest = int(np.flatnonzero(left)[-1])
    others = left.copy()
    others[longest] -= 1
    source = undominated_fillings(others, len(left) - 1 - longest, steps)
    found: list[tuple[list[int], int]] = []
    while True:
        found += [([longest, *rest], _times(left, [longest, *rest])) for rest in islice(source, 1)]
        tries = [(filling, times >> age) for age, (filling, times) in enumerate(reversed(found)) if times >> age]
        if not tries:
            return None
        if rank < len(tries):
            return tries[rank]
        rank -= len(tries)


def first_fit(counts: np.ndarray) -> Run | None:
    """The packing that puts each piece, longest first, into the first sequence with room for it."""
    fillings, times, room = [], [], np.empty(0, dtype=np.int64)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for i in np.flatnonzero(room >= length).tolist():
            each = int(room[i]) // length
            # Of equal sequences, the first take as many pieces as fit, one may take the rest.
            parts = [(each, min(times[i], left // each))]
            left -= each * parts[0][1]
            if parts[0][1] < times[i] and left:
                parts.append((left, 1))
                left = 0
            parts.append((0, times[i] - sum(n for _, n in parts)))
            made = [(fillings[i] + [length] * pieces, n, int(room[i]) - pieces * length) for pieces, n in parts if n]
            fillings[i], times[i], room[i] = made[0]
            for filling, n, rest in made[1:]:
                fillings.append(filling)
                times.append(n)
                room = np.append(room, rest)
            if not left:
                break
        each = (len(counts) - 1) // length
        for pieces, n in ((each, left // each), (left % each, 1)):
            if pieces and n:
                fillings.append([length] * pieces)
                times.append(n)
                room = np.append(room, len(counts) - 1 - pieces * length)
    run = None
    for filling, n in zip(fillings, times):
        run = Run(run, filling, n, n + (run.sequences if run else 0))
    return run


def best_runs(counts: np.ndarray) -> Run | None:
    """The packing with the fewest sequences that the search finds, as its last run.

    First fit gives a packing to begin with. The next one takes the fullest sequence around the longest piece left,
    as often as pieces allow, until none is left. Further ones depart from an
    earlier packing at one place and go on in the same way; those with few and
    early departures come first. A packing is given up once it can't need fewer
    sequences than the best one. The search ends when that is proven for all,
    or after SEARCH_STEPS.
    """
    best, least = first_fit(counts), fewest_sequences(counts)
    fewest = best.sequences if best else 0
    steps = iter(range(SEARCH_STEPS))
    seen: dict[bytes, int] = {}
    serial = count()
    # Departures so far, order of arrival, the runs before, and which choice comes next.
    queue: list[tuple[int, int, Run | None, int]] = [(0, next(serial), None, 0)]
    while queue and fewest > least:
        departures, _, run, rank = heappop(queue)
        left = counts.copy()
        before = run
        while before:
            np.subtract.at(left, before.filling, before.times)
            before = before.before
        sequences = run.sequences if run else 0
        if best and sequences + fewest_sequences(left) >= fewest:
            continue
        if rank:
            chosen = _choice(left, rank - 1, steps)
            if not chosen:
                continue
            heappush(queue, (departures + 1, next(serial), run, rank + 1))
        else:
            chosen = None
        while left.any():
            if not chosen:
                heappush(queue, (departures + 1, next(serial), run, 1))
                longest = int(np.flatnonzero(left)[-1])
                left[longest] -= 1
                filling = [longest, *complete_bin(left, len(left) - 1 - longest)]
                left[longest] += 1
                chosen = filling, _times(left, filling)
            filling, times = chosen
            chosen = None
            np.subtract.at(left, filling, times)
            sequences += times
            run = Run(run, filling, times, sequences)
            if best:
                state = hashlib.sha256(left.tobytes()).digest()
                if next(steps, None) is None:
                    return best
                if sequences + fewest_sequences(left) >= fewest or seen.get(state, fewest) <= sequences:
                    break
                seen[state] = sequences
        else:
            if sequences < fewest:
                best, fewest = run, sequences
    return best


def packing_plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Places for all pieces, given how many have each length.

    Returns rows (length, first rank, last rank + 1, first sequence, offset)
    and the number of sequences. The ranks of a row go to successive sequences.
    """
    runs: list[Run] = []
    run = best_runs(counts)
    while run:
        runs.append(run)
        run = run.before
    used = np.zeros_like(counts)
    plan: list[tuple[int, int, int, int, int]] = []
    for _, filling, times, sequences in reversed(runs):
        offset = 0
        for size in filling:
            plan.append((size, used[size], used[size] + times, sequences - times, offset))
            used[size] += times
            offset += size
    return np.array(plan, dtype=np.int64).reshape(-1, 5), runs[0].sequences if runs else 0


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; no sequence exceeds ``limit`` tokens.

    A piece's rank among those of its length is its number within its part of
    the table plus all in earlier parts, so that a length which very many
    pieces share needs no single task.
    """
    stored = pin(pieces)
    by_part = pin(stored.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces")))
    counts = np.zeros(limit + 1, dtype=np.int64)
    for length, number in by_part.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    plan, _ = packing_plan(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        wanted = (lengths.to_numpy() << RANK_BITS) + ranks.to_numpy()
        row = plan[np.searchsorted(keys, wanted, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + ranks.to_numpy() - row[:, 1], "offset": row[:, 4]})

    before = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    placed = stored.join(earlier, ["length", "part"]).withColumn(
        "_place", place("length", F.col("earlier") + F.col("number"))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document of ``docs`` (doc_id, text) lies in the training sequences.

    ``tokenizer_dir`` holds the vocabulary and defaults to TOKENIZER_DIR.
    """
    return pack(tokenised_pieces(docs.select("doc_id", "text"), tokenizer_dir or os.environ["TOKENIZER_DIR"]))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
