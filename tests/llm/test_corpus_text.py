"""Word-based jobs against plain Python, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjallstat.llm import decontamination, near_duplicates, quality_classifier, quality_rules
from fjallstat.llm.components import connected_components

DOCUMENT = "doc_id long, text string, source string, score string, taken string"


def prose(seed: int, words: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, words))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts():
    first, second, passage = prose(1, 300), prose(2, 200), prose(3, 40)
    return {
        1: first, 2: first, 3: edited(first, 75), 4: edited(first, 50), 5: second, 6: edited(second, 12),
        7: None, 8: "", 9: " \n\t", 10: "one two", 11: "one  two\n", 12: "a b c d e a b c d e x",
        13: prose(4, 100) + "\n" + passage, 14: prose(5, 20_000), 15: "é ß é ß é ß é ß é ß é ß", 16: "line\nline\n#$ x\nline",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", "kept", None) for i, t in texts.items()] + [(1, texts[1], "s", "kept", None), (None, texts[5], None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def grams(text):
    words = (text or "").split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_links_equal_a_comparison_of_all_pairs(docs):
    rows = [(r["doc_id"], grams(r["text"])) for r in docs.select("doc_id", "text").collect()]

    def linked(a, b):
        return a == b or len(a & b) >= 0.8 * len(a | b)

    expected = Counter((i, sum(linked(a, b) for _, b in rows) - 1) for i, a in rows)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in found) == expected
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert [classes[i] for i in (1, 2, 3, 4)] == [1] * 4
    assert classes[6] == 6 and classes[None] == classes[5] == 5
    assert classes[7] == classes[8] == classes[9] == 7 and classes[10] == classes[11] == 10


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    base = prose(9, 120)
    rows = [(i, base.replace(base.split(" ")[i], f"own{i}", 1)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "n_links").collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    parts = {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "n_links").collect()}
    assert whole == parts == {(i, 0, 39) for i in range(40)}


def test_one_near_duplicate_stays(docs, empty):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 5, 6, 7, 10, 12, 13, 14, 15, 16])
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_near_duplicates_without_or_with_one_doc_id(spark):
    first, second = prose(30, 200), prose(31, 200)
    rows = [(None, first), (None, edited(first, 100)), (None, first), (3, second), (3, edited(second, 100)), (4, edited(second, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped_id", F.lit(1))
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert [r["n_links"] for r in found] == [2] * 6 and {r["class_id"] for r in found} == {None, 3}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([None, 3])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 71), (71, 71)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {70: 70, 71: 70}


def test_band_shape_reaches_the_recall():
    bands, rows = near_duplicates.band_shape(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= 256
    with pytest.raises(ValueError):
        near_duplicates.band_shape(0.1, 0.9999, most_hashes=10)


def test_leaks_are_found_whole_and_reordered(spark, docs, empty, texts):
    words = prose(3, 40).split(" ")
    swapped = " ".join(words[20:] + ["between"] + words[:20])
    more = spark.createDataFrame([(20, swapped), (21, " ".join(words[:12]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words)), (3, None), (4, ""), (5, "one two")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs.select("doc_id", "text").union(more), benchmark).collect()
    by_doc = {r["doc_id"]: r for r in found}
    assert {i: by_doc[i]["item_id"] for i in by_doc} == {13: 1, 20: 1, 10: 5, 11: 5}
    assert by_doc[13]["coverage"] == 1.0 and [tuple(t) for t in by_doc[13]["tiles"]] == [(100, 0, 40)]
    assert sorted(tuple(t) for t in by_doc[20]["tiles"]) == [(0, 20, 20), (21, 0, 20)]
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def tiled(text, item, least=5):
    """Greedy string tiling by comparing every two places: the item's share under tiles."""
    a, b = text.lower().split(), item.lower().split()
    least, free_a, free_b, covered = min(least, len(b)), [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered / len(b)
        free_a[i : i + n], free_b[j : j + n], covered = [False] * n, [False] * n, covered + n


def test_tiles_equal_a_comparison_of_all_places(spark, monkeypatch):
    random = np.random.default_rng(8)
    words = [[f"w{n}" for n in random.integers(0, 3, size)] for size in (60, 45, 30, 8, 4)]
    items = [(i, " ".join(w)) for i, w in enumerate(words)] + [(9, "same " * 12)]
    texts = [" ".join([*words[0][30:], "x", *words[1][:25], *(["same"] * i), *words[2][i:], *words[0][:20]]) for i in range(0, 24, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    shares = {(d, i): tiled(text, item) for d, text in enumerate(texts) for i, item in items}
    expected = {pair: pytest.approx(share) for pair, share in shares.items() if share >= 0.5}
    assert 0 < len(expected) < len(shares)
    for portion_bytes in (decontamination.PORTION_BYTES, 200):
        monkeypatch.setattr(decontamination, "PORTION_BYTES", portion_bytes)
        found = decontamination.benchmark_leaks(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in found} == expected and len(found) == len(expected)
        one = benchmark.where("item_id IN (1, 9)")
        kept = decontamination.drop_leaks(docs, one).collect()
        assert {r["doc_id"] for r in kept} == set(range(len(texts))) - {d for d, i in expected if i in (1, 9)}


def test_word_counts_equal_plain_python(docs, empty):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    for r in quality_rules.with_word_counts(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(r["text"])
    assert quality_rules.screen(empty).count() == 0


def test_cascade_order_changes_nothing_but_the_first_rule(docs):
    rules = quality_rules.default_rules()
    counted = quality_rules.with_word_counts(docs)
    names = list(rules)
    one, other = quality_rules.cascade(rules, names), quality_rules.cascade(rules, names[::-1])
    assert counted.where(one.isNull() != other.isNull()).count() == 0
    assert sorted(quality_rules.rule_order(docs, rules)) == sorted(names)


def test_clean_texts_are_kept_and_junk_is_not(spark):
    clean = "The station opened in May. It reports each hour, and its records reach back many years without a gap."
    junk = [clean.upper(), " ".join(w + "###" for w in clean.split()), "same " * 30, "".join(f"w{i} w{i} " for i in range(20))]
    docs = spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.screen(docs).collect()} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_classifier_separates_held_out_texts(spark, empty):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{w}$$$" for w in prose(i, 60).split())) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(900, None)], "doc_id long, quality int")
    weights = quality_classifier.train_quality_model(docs, labels)
    assert (weights == quality_classifier.train_quality_model(docs.repartition(5), labels)).all()
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, weights).collect()}
    assert len(found) == 242 and all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(160, 240)]) > 0.95
    kept = quality_classifier.keep_good_quality(docs, labels)
    assert kept.columns == docs.columns and {r["score"] for r in kept.collect()} == {"old"}
    assert set(quality_classifier.score_quality(docs, quality_classifier.train_quality_model(docs, labels.limit(0))).toPandas()["score"]) == {0.5}
    assert quality_classifier.keep_good_quality(empty, labels).count() == 0


def test_a_slow_rule_comes_after_a_quick_one_that_rejects_as_much(spark):
    docs = spark.createDataFrame([(i, f"{'word ' * 300}{i}") for i in range(400)], "doc_id long, text string")
    odd = F.col("doc_id") % 2 == 0
    slow = F.aggregate(F.split("text", ""), F.lit(0), lambda total, letter: total + F.length(F.sha2(letter, 256)))
    rules = {"slow": odd & (slow > 0), "quick": odd, "never": F.col("doc_id") < 0}
    assert quality_rules.rule_order(docs, rules) == ["quick", "slow", "never"]
