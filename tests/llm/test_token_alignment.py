"""Token alignment against a plain version that compares all tokens of a document."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staywise.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def plain(texts):
    """Rows of (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), token by token."""
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    documents = []
    for text in texts:
        a = b = ()
        if text:
            a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i)))
                 for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
                 for i in model.encode(text)]
            if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                a = b = ()
        spans = []
        for tokens in (a, b):
            at = 0
            spans.append([(i, at, at := at + len(x)) for i, x in tokens])
        ends = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        sides = [[[] for _ in ends] for _ in spans]
        for side, tokens in zip(sides, spans):
            group = 0
            for i, start, _ in tokens:
                while start >= ends[group]:
                    group += 1
                side[group].append(str(i))
        groups = ";".join(",".join(a) + "|" + ",".join(b) for a, b in zip(*sides))
        links, first = [], 0
        for i, start, stop in spans[0]:
            while first < len(spans[1]) and spans[1][first][2] <= start:
                first += 1
            at = first
            while at < len(spans[1]) and spans[1][at][1] < stop:
                links.append((i, spans[1][at][0]))
                at += 1
        documents.append((len(a), len(b), len(ends), links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    counts = Counter(pair for *_, links, _ in documents for pair in set(links))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(a, b, n, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, n, links, digest in documents]


def odd_texts():
    """Made-up texts: rare letters, white space of all kinds, special strings, copies and one very long text."""
    random = np.random.default_rng(5)
    words = ["therou", "naïve", "東京", "x", "<|endoftext|>", "<s>", "1234567", "don't", "🙂🙂", "...", "erenhest", "a\tb", "q\n\nr", "unhappily"]
    gaps = [" ", " ", " ", "  ", "\n", "\n  ", " \n", "    ", ""]
    texts = ["".join(word + gap for word, gap in zip(random.choice(words, n), random.choice(gaps, n))) for n in range(1, 60)]
    long = " ".join("".join(random.choice(list("etaoinshr"), random.integers(2, 12))) for _ in range(700))
    return [None, "", " ", "\n", "a", "ﬁne ½", "▁ a", "a  ", texts[9], *texts, long, long[:500] + "é" * 900 + long[500:]]


@pytest.mark.parametrize("size", [1 << 16, 300])
def test_equals_a_plain_version_also_in_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", size)
    tokenizers, texts = token_alignment.load_tokenizers(FOLDER), odd_texts()
    if size == 300:
        # The workers don't see the smaller size, so fragments are composed here, in several orders.
        for text, expected in zip(texts, plain(texts)):
            if not text or len(text) <= size:
                continue
            parts = [token_alignment.fragment(tokenizers, row["text"], row["low"], row["high"])
                     for row in token_alignment._ranges(text)]
            assert len(parts) > 1
            left = parts[0]
            for part in parts[1:]:
                left = token_alignment.compose(tokenizers, left, part)
            while len(parts) > 1:
                parts = [token_alignment.compose(tokenizers, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                         for i in range(0, len(parts), 2)]
            for whole in (left, parts[0]):
                digest = hashlib.sha256(whole["groups"][:-1]).hexdigest() if whole["valid"] else ""
                counts = tuple(whole[name] for name in token_alignment.COUNTS) if whole["valid"] else (0,) * 4
                assert (*counts, digest) == (*expected[:4], expected[6])
        return
    texts += [texts[-2] * 60 + "x" * 70_000 + " end", texts[-2] * 20 + "▁"]
    assert min(len(texts[-2]) // 3, len(texts[-1])) > size
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, part string")
    got = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(docs.repartition(3)).select(
        "doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256").collect()}
    assert got == dict(enumerate(plain(texts)))
    assert got[len(texts) - 2][0] > 0 and got[len(texts) - 1][0] == 0
    assert token_alignment.aligned_documents(docs.limit(0)).count() == 0
