"""Fingerprints, vector codes, radix-sorted ranks and draws that resemble a target, against plain Python."""

import hashlib
import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjallstat.llm import fingerprints, part_trees, radix_sort, target_sampling, vector_codes


def fingerprint_of(spark, texts, **settings):
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    found = rows.select("at", fingerprints.fingerprint(F.col("text"), **settings).alias("kept")).orderBy("at").collect()
    return [[tuple(k) for k in row["kept"]] for row in found]


@pytest.mark.parametrize("window", [1, 2, 5, 8])
def test_each_window_keeps_its_rightmost_least_hash(spark, window):
    words = [random.Random(window).choice("abcd") for _ in range(300)]
    text = " ".join(words)
    # With windows of one hash, all of them are kept.
    hashes = [h for h, _ in fingerprint_of(spark, [text], size=3, window=1)[0]]
    assert len(hashes) == 298
    ranks = [h >> 28 for h in hashes]
    expected = sorted({max(range(at, at + window), key=lambda i: (-ranks[i], i)) for at in range(299 - window)})
    assert fingerprint_of(spark, [text], size=3, window=window)[0] == [(hashes[i], i) for i in expected]


def test_shared_passages_leave_a_shared_hash(spark):
    passage = " ".join(f"shared{i}" for i in range(12))
    texts = [f"{' '.join(f'{name}{i}' for i in range(40))} {passage}  {name} end" for name in ("one", "two")]
    one, two, short, again, blank, null = fingerprint_of(spark, [*texts, "too short", " too\tshort\n", " \n", None])
    assert {h for h, _ in one} & {h for h, _ in two}
    assert short == again and len(short) == 1 and blank == null == []


def test_documents_beside_their_edited_text(spark):
    rows = [(i * 7, " ".join(f"å{i}w{k}" for k in range(i * 3))) for i in range(40)] + [(3, None), (None, "no id here"), (1000, "x" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edited(docs).collect()}
    ordered = sorted(rows, key=lambda r: -math.inf if r[0] is None else r[0], reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, third = text or "", len(text or "") // 3
        assert found[doc_id]["edited"] == text[: len(text) - third] + (after or "")[:third]
        assert found[doc_id]["n_chars"] == len(text)
    assert 0.3 < found[39 * 7]["near_edited"] < 0.7 and found[39 * 7]["near_next"] == 0
    assert fingerprints.compare_with_edited(docs.where("false")).count() == 0


def test_rows_with_one_doc_id_share_their_next_text(spark):
    docs = spark.createDataFrame([(2, "a", "x"), (2, "b", "x"), (1, "d", "x"), (1, "c", "x")], "doc_id long, text string, next_text string")
    assert sorted(map(tuple, fingerprints.with_next_text(docs).collect())) == [(1, "c", "a"), (1, "d", "a"), (2, "a", "c"), (2, "b", "c")]


def nearest(points, entries):
    return ((points[:, None, :] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("scale", [3, 10**5, 10**8])
def test_trees_assign_points_to_their_nearest_entries(scale):
    random = np.random.default_rng(scale)
    points, entries = (random.normal(0, scale, (n, 4)).astype(np.int64) for n in (500, 37))
    points[:100], entries[5] = points[0], entries[4]
    tree = part_trees.build_tree(points, 16)
    found, sums, counts = part_trees.nearest_entries(tree, entries)
    expected = nearest(points, entries)
    assert (found == expected[tree.order]).all()
    assert (counts == np.bincount(expected, minlength=37)).all()
    assert all((sums[e] == points[expected == e].sum(axis=0)).all() for e in range(37))


def test_vector_codes_equal_plain_rounds(spark):
    random = np.random.default_rng(3)
    values = random.normal(0, 1, (600, 8)).round(3)
    values[50:200] = values[50]
    rows = [(i, v.tolist(), i % 3 if i % 5 else None) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.5] * 7 + [None], 1), (902, [math.nan] * 8, 1), (903, [math.inf] * 8, 2), (904, [0.5] * 3, 2), (905, [], 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress_vectors(vectors, parts=2, entries=16, rounds=3)
    found = {r["vec_id"]: r for r in vector_codes.with_label_error(coded).collect()}

    parts = np.split(np.floor(values * 1024).astype(np.int64), 2, axis=1)
    expected = [part[:16].copy() for part in parts]
    for _ in range(3):
        for part, entries in zip(parts, expected, strict=True):
            own = nearest(part, entries)
            for e in set(own):
                entries[e] = part[own == e].sum(axis=0) // (own == e).sum()
    codes = [nearest(part, entries) for part, entries in zip(parts, expected, strict=True)]
    errors = sum(((part - entries[own]) ** 2).sum(axis=1) for part, entries, own in zip(parts, expected, codes, strict=True))
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += int(error)
    assert (books.entries == np.stack(expected)).all()
    assert set(found) == set(range(600))
    for i, _, label in rows:
        assert (found[i]["codes"], found[i]["error"]) == ([own[i] for own in codes], errors[i])
        assert found[i]["label_error"] == by_label[label]
    assert np.abs(books.decode(np.array(codes).T) - values).mean() < np.abs(values).mean()
    none, books = vector_codes.compress_vectors(vectors.where("vec_id >= 900 AND vec_id < 904"))
    assert vector_codes.with_label_error(none).count() == 0 and books.sha256() == hashlib.sha256(b"").hexdigest()


def test_ranks_follow_all_keys(spark):
    random = np.random.default_rng(5)
    rows = [(int(a), int(b), "x") for a, b in zip(random.integers(-50, 50, 20_000), random.integers(-(2**62), 2**62, 20_000), strict=True)]
    rows += [(1, None, "x"), (None, 5, "x"), (None, None, "x"), (3, 2**63 - 1, "x"), (3, -(2**63), "x"), rows[0]]
    table = spark.createDataFrame(rows, "a long, b long, rank string").repartition(7)
    found = sorted(radix_sort.with_ranks(table, ["a", "b"]).collect(), key=lambda r: r["rank"])
    last = 2**64
    assert [(r["a"], r["b"]) for r in found] == sorted(
        (r[:2] for r in rows), key=lambda r: tuple(last if k is None else k for k in r)
    )
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 1))
    assert radix_sort.with_ranks(table.where("false"), ["a", "b"]).count() == 0


def test_draw_prefers_documents_like_the_target(spark):
    words = random.Random(2)
    rows = [(i, " ".join(words.choice(("Rain", "snow", "wind") if i % 4 == 0 else ("bank", "loan", "rate")) for _ in range(15 + i % 20))) for i in range(400)]
    rows += [(None, "rain " * 30), (5000, None), (5001, "?!"), (5002, "rain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("rain, snow & WIND; " * 100,), (None,)], "text string")
    found = target_sampling.resample(docs, target, longest=2, buckets=1000).collect()

    def features(text):
        own = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return [crc32(f.encode()) % 1000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]], len(own)

    held = {doc_id: features(text) for doc_id, text in rows}
    source, aim = Counter(b for own, _ in held.values() for b in own), Counter(features("rain snow wind " * 100)[0])
    total, aims = source.total() + 1000, aim.total() + 1000
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * total / ((source[b] + 1) * aims))) for b in range(1000)}
    assert len(found) == len(rows)
    for row in found:
        own, _ = held[row["doc_id"]]
        assert (row["n_features"], row["weight"]) == (len(own), sum(gain[b] for b in own) // max(len(own), 1))
    enough = [r for r in found if held[r["doc_id"]][1] >= 20]
    ordered = sorted(enough, key=lambda r: (-r["score"], r["doc_id"] or 2**63))
    drawn = [r["doc_id"] for r in ordered[: len(enough) // 10]]
    assert [r["doc_id"] for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sum(d is None or d % 4 == 0 for d in drawn) > 0.6 * len(drawn)
    assert target_sampling.resample(docs.where("false"), target).count() == 0
