"""The corpus jobs over a whole data folder, against plain Python."""

import hashlib
import os
import re
from zlib import crc32

import pytest

import corpus_pipeline
from fjallstat.llm import queries
from fjallstat.sources.tables import table_path

KEY = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "text").collect()}


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


def test_secrets_equal_a_plain_search(spark, sf001, texts):
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, sf001).collect()}
    assert found.keys() == texts.keys()
    total = 0
    for doc_id, text in texts.items():
        spans = [("assign", *m.span()) for m in re.finditer(KEY, text) if len(m[2]) >= 12]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        row, kinds = found[doc_id], ["assign", "access", "hex"]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        spans.sort(key=lambda s: (s[1], kinds.index(s[0])))
        assert row["base_sha256"] == digest(spans)
        assert {f"{kind}:{start}:{end}" for kind, start, end in spans} <= set(row["spans"].split(","))
        total += len(spans)
    assert total > 0


def test_personal_data_equals_a_plain_search(spark, sf001, texts):
    found = {r["doc_id"]: r for r in queries.document_personal_data(spark, sf001).collect()}
    assert found.keys() == texts.keys()
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(part) <= 255 for part in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(only_digits(hit)) <= 19 and luhn(only_digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(only_digits(hit)) <= 15),
    }
    total = 0
    for doc_id, text in texts.items():
        spans = [(kind, *m.span()) for kind, (form, valid) in forms.items() for m in re.finditer(form, text) if valid(m[0])]
        row = found[doc_id]
        assert [row[f"n_{kind}"] for kind in forms] == [sum(s[0] == kind for s in spans) for kind in forms]
        assert row["base_sha256"] == digest(spans)
        total += len(spans)
    assert total > 0


def test_shards_are_even_and_without_gaps(spark, sf001, texts):
    found = queries.document_shards(spark, sf001).toPandas()
    sizes = {doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()}
    assert dict(zip(found["doc_id"], found["size"], strict=True)) == sizes
    assert all(found["text_crc32"] == [crc32(texts[i].encode()) for i in found["doc_id"]])
    assert set(found["law"]) == {"bytes"} and found["grown_shard"].isna().all()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    # No shard can be evener than the largest document allows.
    assert found.groupby("shard")["size"].sum().max() <= sum(sizes.values()) / 8 + max(sizes.values())


def test_scores_keep_to_their_folds_and_bounds(spark, sf001, texts):
    quality = queries.document_quality(spark, sf001).collect()
    languages = queries.document_languages(spark, sf001).collect()
    assert {r["doc_id"] for r in quality} == {r["doc_id"] for r in languages} == texts.keys()
    for row in quality:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for row in languages:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[row["doc_id"]]))


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_pipeline_stages_follow_each_other(spark, sf001, texts):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, sf001).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.join(before, "doc_id", "left_anti").isEmpty() and 0 < kept.count() <= before.count(), name
    mixed = corpus_pipeline.mix_sources(spark, kept, sf001)
    assert mixed.columns == docs.columns and mixed.join(kept, "doc_id", "left_anti").isEmpty()
    tokens = corpus_pipeline.run(spark, sf001).orderBy("start").collect()
    assert {r["doc_id"] for r in tokens} <= {r["doc_id"] for r in kept.select("doc_id").collect()}
    ends = [0] + [r["start"] + r["n_tokens"] for r in tokens]
    assert [r["start"] for r in tokens] == ends[:-1]
