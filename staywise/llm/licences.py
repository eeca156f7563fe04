"""Licence notices and identifier tags in texts, and how far they restrict use.

One Aho-Corasick automaton finds all phrases in a single pass over the words of
a text. A tag such as ``SPDX-License-Identifier:`` is followed by an expression
of licences joined by and, or and with, which a shunting-yard parser evaluates:
of alternatives the freest counts, of joint licences the strictest, and an
exception loosens the licence that it belongs to.

Nulls and odd rows: a null text counts as empty; texts without notices have no
labels and a restriction of 0; an expression that can't be read counts by its
known licences; repeated rows are scanned each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How far licences restrict use, from public domain (0) to all rights reserved (1).
RESTRICTIONS = {
    0.0: "CC0-1.0 Unlicense",
    0.1: "MIT Apache-2.0 BSD-2-Clause BSD-3-Clause ISC Zlib cc-by CC-BY-3.0 CC-BY-4.0",
    0.3: "MPL-2.0 EPL-2.0 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later",
    0.5: "gpl GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later CC-BY-SA-3.0 CC-BY-SA-4.0",
    0.6: "AGPL-3.0-only AGPL-3.0-or-later",
    0.8: "CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0",
    0.9: "CC-BY-NC-ND-4.0",
    1.0: "reserved",
}
LEVELS = {name: level for level, names in RESTRICTIONS.items() for name in names.split()}
KNOWN = {name.lower(): name for name in LEVELS}
# A licence that isn't listed.
UNLISTED = 0.7
# Share of its restriction that a licence keeps with an exception.
WITH_EXCEPTION = 0.8

BASE_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = BASE_NOTICES | {
    "mit license": "MIT",
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "apache license version 2 0": "Apache-2.0",
    "apache 2 0 license": "Apache-2.0",
    "redistribution and use in source and binary forms": "BSD-3-Clause",
    "bsd 2 clause": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "mozilla public license version 2 0": "MPL-2.0",
    "eclipse public license 2 0": "EPL-2.0",
    "general public license version 2": "GPL-2.0-only",
    "general public license version 3": "GPL-3.0-only",
    "affero general public license version 3": "AGPL-3.0-only",
    "lesser general public license version 2 1": "LGPL-2.1-only",
    "lesser general public license version 3": "LGPL-3.0-only",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by nc sa 4 0": "CC-BY-NC-SA-4.0",
    "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
    "creative commons attribution 4 0": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4 0": "CC-BY-NC-4.0",
    "creative commons zero": "CC0-1.0",
    "released into the public domain": "Unlicense",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.:+-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Characters of words stay, with A to Z in lower case; all others separate words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FINDINGS_SCHEMA = ("doc_id long, n_words long, notices array<struct<phrase string, word long>>, "
                   "labels array<string>, restriction double")
FINDINGS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))),
    ("labels", pa.list_(pa.string())), ("restriction", pa.float64())])


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences of an expression and its restriction; words after its end are ignored."""
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []
    found: set[str] = set()

    def apply() -> None:
        operator, (right, limit), (left, own) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, own * WITH_EXCEPTION))
        else:
            values.append((left | right, max(own, limit) if operator == "and" else min(own, limit)))

    operand_next = True
    try:
        for token in EXPRESSION_TOKEN.findall(expression):
            word = token.lower()
            if operand_next and word == "(":
                operators.append(word)
            elif operand_next and word not in PRECEDENCE and word != ")":
                name = KNOWN.get(word.removesuffix("+")) or KNOWN.get(re.sub(r"\+$", "-or-later", word)) or KNOWN.get(
                    f"{word}-only") or token
                if not (operators and operators[-1] == "with"):
                    found.add(name)
                values.append(({name}, LEVELS.get(name, UNLISTED)))
                operand_next = False
            elif not operand_next and word in PRECEDENCE:
                while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                    apply()
                operators.append(word)
                operand_next = True
            elif not operand_next and word == ")" and "(" in operators:
                while operators[-1] != "(":
                    apply()
                operators.pop()
            else:
                break
        while operators:
            apply()
        return values[-1] if values else (set(), 0.0)
    except IndexError:
        known = {name for name in found if name in LEVELS}
        return known, max(map(LEVELS.get, known), default=0.0)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def find_notices(text: str) -> tuple[int, list[tuple[str, int]]]:
    """Number of words, and every phrase with the number of its first word."""
    words = text.encode().translate(WORD_BYTES).split(b" ")
    words = list(filter(None, words))
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
    notices, passed, at = [], 0, 1
    for end, (phrase, length) in _automaton().iter(joined):
        passed += joined.count(" ", at, end + 1)
        at = end + 1
        notices.append((phrase, passed - length))
    return len(words), notices


def scan(text: str) -> tuple[int, list[tuple[str, int]], set[str], float]:
    """Words, notices, labels and restriction of a text."""
    n_words, notices = find_notices(text)
    labels = {NOTICES[phrase] for phrase, _ in notices if phrase != TAG}
    restriction = max(map(LEVELS.get, labels), default=0.0)
    if any(phrase == TAG for phrase, _ in notices):
        for expression in TAGGED.findall(text):
            licences, level = evaluate(expression)
            labels |= licences
            restriction = max(restriction, level)
    return n_words, notices, labels, restriction


def scan_licences(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its words, notices with their places, licences and restriction."""

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [scan(text or "") for text in batch.column(1).to_pylist()]
            words, notices, labels, restrictions = zip(*scanned) if scanned else ((),) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words, FINDINGS.field("n_words").type),
                pa.array([[{"phrase": phrase, "word": word} for phrase, word in found] for found in notices],
                         FINDINGS.field("notices").type),
                pa.array([sorted(found) for found in labels], FINDINGS.field("labels").type),
                pa.array(restrictions, pa.float64())], schema=FINDINGS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(findings, FINDINGS_SCHEMA)


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the three common notices in every document, all licences found and their restriction."""
    found = scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.create_map(*[F.lit(x) for pair in BASE_NOTICES.items() for x in pair])
    places = F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    words = F.transform("places", lambda notice: notice["word"])
    base_labels = F.array_sort(F.array_distinct(F.transform("places", lambda notice: base[notice["phrase"]])))
    return found.withColumn("places", places).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"))
