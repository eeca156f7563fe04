"""Search for secrets, also inside encoded parts of a text.

Three kinds of secrets are looked for: values assigned to a telling name
(assign), access key ids (access) and long hexadecimal strings (hex). A text is
scanned as it is; then its encoded parts are decoded in place, and the new
layer is scanned too, until nothing is left to decode or a layer comes back.
URL escapes, Unicode escapes, base64, also wrapped into lines, and base64 of
gzip or zlib data are decoded, in any nesting. Base64 is also found where letters,
slashes or dashes before or after it could belong to it. Every character of a layer knows which characters of
the original text it came from, so all spans refer to the original.

Nulls and odd rows: a null text counts as empty and has no secrets; repeated
rows are scanned each; an empty table gives an empty result. Compressed data
that unfolds to more than 64 MB is scanned in overlapping pieces, and only what
holds secrets is kept of it.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

URL_ESCAPES = re.compile("(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINES = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*+(?:\r?\n[A-Za-z0-9+/_-]+)?={0,2}")
# Plain text among other bytes, as long as the shortest assigned secret.
PLAIN_RUN = re.compile(rb"[\t\n\r -~]{12,}")
# How gzip members and zlib data begin.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS
READ_BYTES = 64 * 1024
MAX_UNFOLDED_BYTES = 64 * 1024 * 1024
# Larger data is read in pieces of so many bytes, with so many characters of the one before.
PIECE_BYTES, OVERLAP = 4 * 1024 * 1024, 1024 * 1024

# Characters that texts have few of, and what shows that bytes are UTF-16: any pair of them is a character there.
CONTROLS = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd]")
PLAIN = re.compile("[\t-~]{6}")

SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, layer: int>>"


class Layer(NamedTuple):
    """A text and, for each of its characters, the span of the original that it came from."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets written plainly in ``text``, by start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _encoding(data: bytes, errors: str = "strict") -> str | None:
    """The encoding in which ``data`` is text with at most a tenth of control characters."""
    for encoding in ("utf-8", "utf-16-le", "utf-16-be"):
        try:
            text = data.decode(encoding, errors)
        except UnicodeDecodeError:
            continue
        if text and 10 * len(CONTROLS.findall(text)) <= len(text) and (encoding == "utf-8" or PLAIN.search(text)):
            return encoding
    return None


def _readable(data: bytes) -> str | None:
    encoding = _encoding(data)
    return data.decode(encoding) if encoding else None


def _from_url(part: str) -> str | None:
    return _readable(unquote_to_bytes(part))


def _from_unicode(part: str) -> str | None:
    units = b"".join(int(x[2:], 16).to_bytes(2, "little") for x in re.findall(r"\\u.{4}|\\x..", part))
    try:
        return units.decode("utf-16-le")
    except UnicodeDecodeError:
        return None


def _base64_bytes(letters: str) -> bytes | None:
    letters = letters.translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(letters + "=" * (-len(letters) % 4))
    except binascii.Error:
        return None


def _from_base64(part: str) -> str | None:
    data = _base64_bytes(part.rstrip("="))
    if data is None:
        return None
    return (_from_compressed(data) if COMPRESSED.match(data) else None) or _readable(data)


def _unfolded(data: bytes, at: int) -> Iterator[bytes]:
    """Content of the compressed members of ``data`` from ``at`` on, in pieces; the first must be whole."""
    first = at
    while COMPRESSED.match(data, at):
        start, unfolding = at, zlib.decompressobj(GZIP_OR_ZLIB)
        try:
            while not unfolding.eof:
                part = data[at:at + READ_BYTES]
                piece = unfolding.decompress(part, PIECE_BYTES)
                at += len(part) - len(unfolding.unconsumed_tail) - len(unfolding.unused_data)
                if piece:
                    yield piece
                elif not part and not unfolding.eof:
                    raise zlib.error("incomplete data")
        except zlib.error:
            if start == first:
                raise
            return


def _from_compressed(data: bytes, at: int = 0) -> str | None:
    """The text that ``data`` unfolds to from ``at`` on; of very much data, the parts with secrets."""
    held, size = [], 0
    try:
        for piece in _unfolded(data, at):
            held.append(piece)
            size += len(piece)
            if size > MAX_UNFOLDED_BYTES:
                held.clear()
                return _secret_parts(_unfolded(data, at))
    except zlib.error:
        return None
    return _readable(b"".join(held))


def _secret_parts(pieces: Iterator[bytes]) -> str | None:
    """One part with a secret of each kind from large data, as all of it has the same place in the text."""
    decoder = None
    found: dict[str, tuple[int, str]] = {}
    text = ""
    for piece in pieces:
        decoder = decoder or codecs.getincrementaldecoder(_encoding(piece, "replace") or "utf-8")("replace")
        text = text[-OVERLAP:] + decoder.decode(piece)
        for kind, start, end, depth in scan(text):
            if kind not in found or depth < found[kind][0]:
                found[kind] = depth, text[start:end]
    return " ; ".join(part for _, part in found.values()) or None


def _parts_within(letters: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and content of what is readable in base64 ``letters`` from any of the four places it may begin at."""
    for first in range(4):
        data = _base64_bytes(letters[first:len(letters) - (len(letters) - first) % 4]) or b""
        for run in PLAIN_RUN.finditer(data):
            yield first + run.start() * 4 // 3, first - (-run.end() * 4 // 3), run[0].decode()
        for head in COMPRESSED.finditer(data):
            decoded = _from_compressed(data, head.start())
            if decoded:
                yield first + head.start() * 4 // 3, len(letters), decoded


def _base64(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and content of base64 on one line: a whole run of its letters, or else the readable parts of it."""
    for match in BASE64.finditer(text):
        decoded = _from_base64(match[0])
        if decoded is not None:
            yield *match.span(), decoded
            continue
        kept: list[tuple[int, int, str]] = []
        for part in sorted(_parts_within(match[0].rstrip("="))):
            if not kept or part[0] >= kept[-1][1]:
                kept.append(part)
            elif len(part[2]) > len(kept[-1][2]):
                kept[-1] = part
        for start, end, decoded in kept:
            yield match.start() + start, match.start() + end, decoded


def _wrapped_base64(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and content of base64 that goes over several lines.

    All lines but the first and the last are equally long. Lines of other text
    may stand right before and after, so the first and last are also left out.
    """
    for match in BASE64_LINES.finditer(text):
        lines = [(match.start() + line.start(), match.start() + line.end()) for line in re.finditer(r"[^\r\n]+", match[0])]
        sizes = [len(text[a:b].rstrip("=")) for a, b in lines]
        first = 0
        while first < len(lines) - 1:
            last = first + 1
            while last < len(lines) - 1 and sizes[last + 1] == sizes[first + 1]:
                last += 1
            ends = [last + 1, last] if last < len(lines) - 1 and sizes[last + 1] < sizes[last] else [last, last - 1]
            for i, j in ((i, j) for i in (first, first + 1) for j in ends if i < j):
                a, b = lines[i][0], lines[j][1]
                decoded = _from_base64("".join(text[a:b].split()))
                if decoded is not None:
                    yield a, b, decoded
                    last = j + 1
                    break
            first = last


def _each(pattern: re.Pattern, decode: Callable[[str], str | None]) -> Callable[[str], Iterator[tuple[int, int, str]]]:
    def found(text: str) -> Iterator[tuple[int, int, str]]:
        for match in pattern.finditer(text):
            decoded = decode(match[0])
            if decoded is not None:
                yield *match.span(), decoded

    return found


DECODERS = (("%", _each(URL_ESCAPES, _from_url)), ("\\", _each(UNICODE_ESCAPES, _from_unicode)), ("\n", _wrapped_base64),
            ("", _base64))


def _decoded_layer(layer: Layer) -> Iterator[Layer]:
    """The layers that one kind of decoding, applied wherever it can be, makes of ``layer``."""
    for sign, decode in DECODERS:
        if sign not in layer.text:
            continue
        texts, starts, ends, done = [], [], [], 0
        for a, b, decoded in decode(layer.text):
            texts += [layer.text[done:a], decoded]
            starts += [layer.starts[done:a], np.full(len(decoded), layer.starts[a])]
            ends += [layer.ends[done:a], np.full(len(decoded), layer.ends[b - 1])]
            done = b
        if texts:
            yield Layer("".join([*texts, layer.text[done:]]),
                        np.concatenate([*starts, layer.starts[done:]]), np.concatenate([*ends, layer.ends[done:]]))


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layer) of all secrets; layer 0 is the text itself.

    A secret that several layers show at the same place counts for the first.
    """
    spans = {span: 0 for span in find_secrets(text)}
    if "%" not in text and "\\" not in text and not BASE64.search(text):
        return [(*span, 0) for span in spans]
    places = np.arange(len(text) + 1)
    worklist = [(Layer(text, places[:-1], places[1:]), 0)]
    seen = {hashlib.sha256(text.encode()).digest()}
    while worklist:
        layer, depth = worklist.pop()
        for inner in _decoded_layer(layer):
            digest = hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest()
            if digest in seen:
                continue
            seen.add(digest)
            worklist.append((inner, depth + 1))
            for kind, a, b in find_secrets(inner.text):
                spans.setdefault((kind, int(inner.starts[a]), int(inner.ends[a:b].max())), depth + 1)
    ordered = sorted(spans.items(), key=lambda item: (item[0][1], KINDS.index(item[0][0]), item[0][2]))
    return [(*span, depth) for span, depth in ordered]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id and the spans of all secrets in its text, in code points."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "layer"), span)) for span in scan(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(found, SPANS_SCHEMA)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets, other columns unchanged.

    Overlapping spans are replaced as one, by the kind of the first.
    """

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        merged: list[list] = []
        for kind, start, end, _ in scan(text):
            if merged and start < merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([kind, start, end])
        parts, done = [], 0
        for kind, start, end in merged:
            parts += [text[done:start], f"<{kind}>"]
            done = end
        return "".join([*parts, text[done:]])

    place = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redacted(text) for text in batch.column(place).to_pylist()], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place).name, texts)

    return docs.mapInArrow(rows, docs.schema)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plainly written ones, and all spans."""
    found = secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: (x["layer"] == 0) & (x["kind"] == kind))).cast("long")

    plain = F.filter("spans", lambda x: x["layer"] == 0)
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans"))
