"""Vector clusters and token alignment against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from riderisk.llm import token_alignment, vector_clusters


@pytest.mark.parametrize("count", [1, 5, 6, 40, 300])
def test_tree_finds_the_nearest_with_ties(count):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-3, 3, (count, 3))  # many equal centroids and equal distances
    vectors = rng.integers(-4, 4, (5000, 3))
    distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    number, found = vector_clusters.VantageTree(centroids).nearest(vectors)
    assert (number == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_clusters_equal_a_plain_computation(spark):
    """Made-up vectors: repeated rows and keys, a NULL key, and some that can't take part."""
    rng = np.random.default_rng(1)
    rows = [(i % 190, (rng.normal(size=4) + 4 * (i % 3)).tolist(), i) for i in range(200)]
    rows += [rows[0], (None, [1.0, 2.0, 3.0, 4.0], 0)]
    bad = [(900, None, 0), (901, [1.0], 0), (902, [1.0, 2.0, None, 4.0], 0), (903, [math.nan, 0.0, 0.0, 0.0], 0), (904, [math.inf, 0.0, 0.0, 0.0], 0)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster long").repartition(5)
    points = [[math.floor(256 * x) for x in v] for _, v, _ in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), points[i]))
    centroids, data = [points[i] for i in order[:7]], np.array(points)
    for _ in range(4):
        near = [min(range(7), key=lambda k: (sum((a - b) ** 2 for a, b in zip(p, centroids[k])), k)) for p in points]
        centroids = [[int(c) // near.count(k) for c in data[np.array(near) == k].sum(axis=0)] if k in near else centroids[k] for k in range(7)]
    want = Counter()
    for (key, _, _), p in zip(rows, points):
        distance, k = min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
        want[key, k, distance] += 1
    assigned, clusters = vector_clusters.cluster_vectors(frame, count=7, rounds=4, size=4)
    assert Counter(tuple(r) for r in assigned.select("vec_id", "cluster", "distance").collect()) == want
    found = clusters.orderBy("cluster").collect()
    assert [r["centroid"] for r in found] == centroids
    assert sum(r["inertia"] for r in found) == sum(d * n for (_, _, d), n in want.items()) and sum(r["vectors"] for r in found) == len(rows)


def test_no_vectors_to_cluster(spark):
    assigned, clusters = vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>"))
    assert assigned.isEmpty() and clusters.isEmpty()


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain_alignment(texts, files):
    """Groups and links of each text, from the tokenizer libraries token by token."""
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    for text in texts:
        ends, groups, links = {}, [], []
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            a_ids, end = encoded.ids, 0
            for i, token in enumerate(encoded.tokens):  # one character stands for each byte
                ends[end := end + len(token)] = i
            b_ids = b.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(b.id_to_piece, b_ids)]
            if b"".join(pieces) == f" {text}".encode():
                end = last_a = last_b = 0
                for j, piece in enumerate(pieces, 1):
                    end += len(piece)
                    if end in ends:
                        i = ends[end] + 1
                        groups.append("|".join([",".join(map(str, a_ids[last_a:i])), ",".join(map(str, b_ids[last_b:j]))]))
                        links.append((a_ids[i - 1], b_ids[j - 1]))
                        last_a, last_b = i, j
        yield (len(a_ids), len(b_ids)) if links else (0, 0), groups, links


@pytest.mark.parametrize("most_sent", [0, 10**6])
def test_alignment_equals_the_libraries(spark, make_docs, mixed_texts, files, most_sent):
    texts = mixed_texts + ["▁ not given back", "a\n  b    c　 d\x1c e", "<|endoftext|></s> <0x41>", "naïve façade — 12,5 €\t\tx", "\0", "  "]
    want = list(_plain_alignment(texts, files))
    counts = Counter(link for _, _, links in want for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    aligned, links = token_alignment.align_tokenizers(make_docs(texts, "n_links"), *files, most_sent=most_sent)
    rows = aligned.orderBy("doc_id").collect()
    for row, (sizes, groups, own) in zip(rows, want, strict=True):
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (*sizes, len(groups), len(own))
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (row["n_best"], row["count_sum"]) == (sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own))
    assert {(r["a_id"], r["b_id"]): (r["n"], r["best"]) for r in links.collect()} == {p: (n, n == highest[p[1]]) for p, n in counts.items()}


def test_no_texts_to_align(spark, make_docs, files):
    for texts in ([], [None, ""]):
        aligned, links = token_alignment.align_tokenizers(make_docs(texts), *files)
        assert aligned.count() == len(texts) and links.isEmpty()
