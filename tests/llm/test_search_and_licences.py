"""Ranked search and licence scans against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from staywise.llm import licences, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs, items):
    """All scores, document by document."""
    found = {i: Counter(TERM.findall((text or "").translate(LOWER))) for i, text in docs}
    total, n_docs = sum(sum(x.values()) for x in found.values()), sum(bool(x) for x in found.values())
    holders = Counter(term for terms in found.values() for term in terms)
    ranked = []
    for item, text in items:
        scores = []
        for i, terms in found.items():
            norm = 50 + 50 * sum(terms.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 20 * norm)) for t in set(TERM.findall((text or "").translate(LOWER))) if t in terms)
            scores.append((-score, i))
        ranked += [(item, n, i, -score) for n, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:50], 1)]
    return ranked


def test_ranking_equals_all_scores(spark, monkeypatch):
    random = np.random.default_rng(2)
    words = [f"W{i}é" if i % 3 else f"w{i}" for i in range(120)]
    # Made-up texts; many are copies, so that scores tie.
    texts = [" ,".join(words[int(i)] for i in random.zipf(1.3, random.integers(1, 60)) % 120) for _ in range(300)]
    docs = list(enumerate([*texts, *texts[:90], None, "", "...", texts[5] * 40]))[::-1]
    items = [(7, texts[3]), (8, "w3 w3 w6 unknown"), (9, None), (10, "unknown"), (11, " ".join(words)), (12, texts[3])]
    frame = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranking(docs, items)
    for at_once in (5000, 2):
        monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
        assert sorted(map(tuple, ranked_search.best_documents(frame, wanted).collect())) == sorted(expected)
    assert ranked_search.best_documents(frame.limit(0), wanted).count() == 0
    assert ranked_search.best_documents(frame, wanted.limit(0)).count() == 0


def test_treap_finds_the_highest_sums():
    random = np.random.default_rng(4)
    for rows, columns in ((1, 1), (5, 700), (300, 3), (64, 1500)):
        grid = random.integers(1, 40, (rows, columns)) * (random.random((rows, columns)) < 0.2)
        treap = ranked_search.Treap(*np.nonzero(grid), grid[grid > 0])
        for _ in range(10):
            own = np.unique(random.integers(0, rows, 6))
            sums = grid[own].sum(axis=0)
            order = [i for i in np.lexsort((np.arange(columns), -sums)) if sums[i] >= 3][:50]
            found, scores = treap.search(own, 3)
            assert found.tolist() == order and scores.tolist() == sums[order].tolist()


def test_notices_are_found_where_their_words_stand():
    random = np.random.default_rng(8)
    words = ["cc", "by", "CC", "All", "rights", "reserved", "general", "public", "license", "é", "MIT", "x_", "by "]
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for _ in range(300):
        text = "".join(w + gap for w, gap in zip(random.choice(words, 40), random.choice([" ", "-", "\n", ". "], 40)))
        found = pattern.findall(text.translate(LOWER))
        n_words, notices = licences.find_notices(text)
        expected = [(phrase, i) for phrase in licences.NOTICES for i in range(len(found))
                    if found[i:i + phrase.count(" ") + 1] == phrase.split()]
        assert n_words == len(found) and sorted(notices) == sorted(expected)


@pytest.mark.parametrize("expression, names, level", [
    ("MIT", {"MIT"}, 0.1), ("mit OR gpl-2.0-only", {"MIT", "GPL-2.0-only"}, 0.1), ("MIT AND GPL-2.0+ */", {"MIT", "GPL-2.0-or-later"}, 0.5),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"GPL-2.0-only"}, 0.4),
    ("CC0-1.0 OR MIT AND AGPL-3.0-only", {"CC0-1.0", "MIT", "AGPL-3.0-only"}, 0.0),
    ("(CC0-1.0 OR MIT) AND AGPL-3.0-only", {"CC0-1.0", "MIT", "AGPL-3.0-only"}, 0.6),
    ("(MIT", {"MIT"}, 0.1), ("MIT AND", {"MIT"}, 0.1), ("", set(), 0.0), (") OR", set(), 0.0), ("Own-1.0", {"Own-1.0"}, 0.7),
])
def test_expressions(expression, names, level):
    found, restriction = licences.evaluate(expression)
    assert found == names and restriction == pytest.approx(level)


def test_licences_of_documents(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved.", "a"), (2, None, "b"), (3, "", "c"),
            (4, "// SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", None), (None, "gnu general public license, version 3", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    found = {r["doc_id"]: (r["n_words"], r["labels"], r["restriction"]) for r in licences.scan_licences(docs).collect()}
    assert found == {
        1: (10, ["CC-BY-NC-4.0", "cc-by", "reserved"], 1.0), 2: (0, [], 0.0), 3: (0, [], 0.0),
        4: (9, ["Apache-2.0", "MIT"], 0.1), None: (6, ["GPL-3.0-only", "gpl"], 0.5)}
    assert licences.scan_licences(docs.limit(0)).count() == 0
