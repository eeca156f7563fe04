"""Report functions and the whole corpus pipeline on small tables, every column against a plain version."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

import corpus_pipeline
from staywise.llm import (
    exact_copies,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepieces,
    similar_sets,
    toxicity,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def by_id(report):
    return {row["doc_id"]: row for row in report.collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_report(spark, small_dir, texts):
    found = by_id(quality_rules.document_quality_report(spark, small_dir))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = WORD.findall(text), found[doc_id]
        windows = list(zip(words, words[1:], words[2:]))
        held = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if held[window] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert row["base_failed"] == (len(words) < 50 or 2 * repeated > len(words))
        assert not (row["base_failed"] and row["kept"])


def test_exact_copy_report(spark, small_dir, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(WORD.findall(text))].append((-len(text), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1], sha256(normal))
        for normal, group in groups.items() for _, doc_id in group
    }
    found = by_id(exact_copies.exact_copy_report(spark, small_dir))
    assert {i: (x["keep_id"], x["group_size"], x["kept"], x["text_sha256"]) for i, x in found.items()} == expected


def test_secret_report(spark, small_dir, texts):
    found = by_id(secret_scan.secret_report(spark, small_dir))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        plain = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        row, kinds = found[doc_id], Counter(span[3] for span in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row["base_sha256"] == sha256(",".join(plain)) and set(plain) <= set(row["spans"].split(",")) | {""}


def test_piece_digest_report(spark, small_dir, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(sentencepieces.piece_digest_report(spark, small_dir))
    for doc_id, text in texts.items():
        ids, row = model.encode(text), found[doc_id]
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))


@pytest.mark.parametrize("report, parts, held", [
    (toxicity.toxicity_report, 3, 1), (quality_classifier.quality_score_report, 4, 2)])
def test_score_reports(spark, small_dir, texts, report, parts, held):
    found = by_id(report(spark, small_dir))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % parts == held)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_pipeline_packs_what_the_stages_keep(spark, small_dir, texts):
    packed = corpus_pipeline.run(spark, small_dir).collect()
    good = {i for i, row in by_id(quality_rules.document_quality_report(spark, small_dir)).items() if row["kept"]}
    classes = by_id(similar_sets.similar_document_report(spark, small_dir))
    ids = {row["doc_id"] for row in packed}
    assert ids and ids <= good
    # One document of each class of similar ones that has a good one, as no two are left that are linked.
    assert {classes[i]["component_id"] for i in ids} == {classes[i]["component_id"] for i in good}
    filled = defaultdict(list)
    for row in packed:
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
