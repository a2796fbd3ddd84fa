"""Repeated passages, near-duplicates and benchmark passages against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from riderisk.llm import decontaminate, near_duplicates, repeated_passages
from riderisk.llm.words import folded_words


def _blocks(count: int) -> list[str]:
    """Made-up texts with one opening, and passages that break off at any word."""
    pick = random.Random(3)
    blocks = [[f"b{i}w{j}" for j in range(pick.randint(20, 70))] for i in range(12)]
    opening = [f"o{j}" for j in range(90)]
    return [" ".join(opening + [w for b in pick.sample(blocks, pick.randint(1, 4)) for w in b[:pick.randint(20, 70)]]) for _ in range(count)]


@pytest.mark.parametrize("kind", ["mixed", "blocks"])
def test_repeated_windows_are_cut(make_docs, mixed_texts, kind):
    mixed_texts = mixed_texts if kind == "mixed" else _blocks(150)
    cut = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(make_docs(mixed_texts, "n_removed")).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in mixed_texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    assert len(cut) == len(mixed_texts)
    for key, own in enumerate(words):
        hit = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert cut[key]["n_removed"] == len(hit)
        assert (cut[key]["text"] or "").split() == [w for i, w in enumerate(own) if i not in hit]
    assert repeated_passages.remove_repeated_passages(make_docs([])).count() == 0


def _similar(a: Counter, b: Counter) -> bool:
    common = sum((a & b).values())
    return common >= 0.8 * (sum(a.values()) + sum(b.values()) - common) - 1e-9


@pytest.mark.parametrize("part_bytes", [1 << 22, 1 << 17])
def test_a_crowded_band_gives_few_links(spark, monkeypatch, part_bytes):
    """Made-up members of one band, many of them similar: the links join the same classes as all similar pairs do."""
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)
    rng = np.random.default_rng(6)
    members = [np.unique(np.concatenate([rng.choice(80, 76, replace=False), rng.integers(1000, 9999, rng.integers(0, 30))])).astype(np.uint32) for _ in range(150)]
    known = spark.createDataFrame([(i, bytearray(m.tobytes())) for i, m in enumerate(members)], "id long, regions binary").selectExpr("*", "length(regions) AS size")
    band = spark.range(150).selectExpr("id", "7L AS band", "id AS component")
    links = near_duplicates._links_within(band, known).collect()
    pairs = [(a, b) for a, b in itertools.combinations(range(150), 2)
             if (both := len(np.intersect1d(members[a], members[b]))) >= 0.8 * (len(members[a]) + len(members[b]) - both) - 1e-9]

    def classes(found):
        label = list(range(150))
        for a, b in found:
            label = [label[a] if c == label[b] else c for c in label]
        return {frozenset(i for i in range(150) if label[i] == c) for c in label}

    assert classes([(r["id"], r["hub"]) for r in links]) == classes(pairs)
    assert 1 < len(classes(pairs)) < 150 and len(links) < (150 if part_bytes > 1 << 20 else len(pairs))


def test_near_duplicate_classes(make_docs, mixed_texts):
    base = [f"w{i}" for i in range(200)]
    chain = [" ".join(base[i:i + 150]) for i in range(0, 50, 8)]  # neighbours are similar, the ends are not
    texts = mixed_texts + chain + ["One two, three four", "one two three FOUR"]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(make_docs(texts)).collect()}
    shingles = []
    for text in texts:
        words = folded_words(text or "")
        shingles.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))))
    classes = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if classes[a] != classes[b] and _similar(shingles[a], shingles[b]):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    assert found == dict(enumerate(classes))
    kept = near_duplicates.keep_one_of_each_class(make_docs(texts)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(classes))
    assert near_duplicates.near_duplicate_classes(make_docs([])).count() == 0


def test_sketches_keep_similar_pairs(spark):
    """Made-up word lists that share 80 % of their elements differ in few enough coordinates."""
    rng = np.random.default_rng(3)
    shared = rng.integers(1, 2 ** 63, (300, 160), dtype=np.uint64)
    region = np.concatenate([np.concatenate([own, rng.integers(1, 2 ** 63, 20, dtype=np.uint64)]) for own in np.repeat(shared, 2, axis=0)])
    sketches = near_duplicates._sketches(near_duplicates.signatures(region, np.full(600, 180))).tolist()
    pairs = spark.createDataFrame(list(zip(sketches[::2], sketches[1::2])), "one array<long>, two array<long>")
    found = [r[0] for r in pairs.select(near_duplicates._different("one", "two")).collect()]
    want = [sum((x >> s) & 15 != (y >> s) & 15 for x, y in zip(a, b) for s in range(0, 64, 4)) for a, b in zip(sketches[::2], sketches[1::2])]
    assert found == want and max(found) <= near_duplicates.MOST_DIFFERENT and 20 < np.mean(found) < 25


def test_near_copies_without_spaces(make_docs):
    # Made-up texts in scripts that put no spaces between words.
    pick = random.Random(5)
    texts = ["".join(chr(pick.randint(*span)) for _ in range(200)) for span in ((0x4E00, 0x9FFF), (0x0E01, 0x0E2E), (0x3041, 0x3096))]
    changed = [t[:100] + t[0] + t[101:] for t in texts]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(make_docs(texts + changed)).collect()}
    assert found == {i: i % 3 for i in range(6)}


def test_only_similarity_decides_what_is_dropped(spark):
    # Made-up texts under repeated and missing keys.
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, one), (5, two), (5, two), (7, two + " end"), (None, three), (None, three + " end"), (None, one), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.keep_one_of_each_class(docs).collect()]
    assert len(kept) == 4 and {(5, one), (5, two), (9, None)} < set(kept)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in found) == [(5, 5), (5, 5), (7, 5), (9, 9)]


def test_benchmark_passages(spark, make_docs, mixed_texts):
    items = [(1, " ".join((mixed_texts[10] or "a b c").split()[:14])), (2, "K, l"), (3, None), (4, "..."), (None, "m m m")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = folded_words(text or "")
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i:i + 10]), set()).add("" if item is None else str(item))
    found = decontaminate.find_benchmark_passages(make_docs(mixed_texts, "n_words"), benchmark)
    for row in found.collect():
        words, hit, hits = folded_words(row["text"] or ""), set(), set()
        for phrase, own in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    hits |= own
        assert row["n_words"] == len(words) and row["hit_items"] == sorted(hits)
        assert {i for s in row["hit_spans"] for i in range(s["start"], s["end"])} == hit
    clean = decontaminate.remove_benchmark_passages(make_docs(["x K l y", "fine", None]), benchmark)
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == ["x  y", "fine", None]


def test_a_task_cuts_benchmark_passages_with_one_python_worker(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "k l")], "item_id long, text string")
    clean = decontaminate.remove_benchmark_passages(make_docs(["k l", "a k l. b K-L c", ""], "hit_spans"), benchmark)
    assert clean._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r["text"], r["hit_spans"]) for r in clean.orderBy("doc_id").collect()] == [("", 7), ("a . b  c", 7), ("", 7)]
