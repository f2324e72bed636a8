"""The digest index, the centroid search and ranked retrieval, against plain Python statements of their results."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gurney.llm import centroids, digest_index, ranked_search


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_filter_adds_finds_and_removes_digests():
    random = np.random.default_rng(1)
    keys = random.integers(-(1 << 62), 1 << 62, (20_000, 4))
    keys[5000:10_000, 1:3] = keys[:5000, 1:3]  # the same tags and buckets, other digests
    table = digest_index.CuckooFilter()
    numbers = table.add(np.concatenate([keys, keys[:3000]]))
    assert (numbers[20_000:] == numbers[:3000]).all() and len(set(numbers)) == 20_000
    assert table.buckets * digest_index.SLOTS < 4 * 20_000
    assert (table.keys[table.held[table.find(keys)]] == keys).all()
    table.remove(keys[::2])
    assert (table.find(keys[::2]) < 0).all() and (table.find(keys[1::2]) >= 0).all()
    table.add(keys[:10])
    assert (table.find(keys[:10]) >= 0).all()


@pytest.mark.parametrize("part_digests", [1 << 18, 8])
def test_index_follows_added_and_removed_texts(spark, docs, rows, nothing, monkeypatch, part_digests):
    monkeypatch.setattr(digest_index, "PART_DIGESTS", part_digests)

    def state(index):
        return {r["sha"]: (r["keep_id"], r["copies"]) for r in index.entries.select(digest_index.sha256().alias("sha"), "keep_id", "copies").collect()}

    def stated(texts):
        groups = defaultdict(list)
        for i, t in texts:
            groups[sha(t)].append(digest_index.NO_ID if i is None else i)
        return {k: (max(v), len(v)) for k, v in groups.items()}

    all_rows = [(r[0], r[1]) for r in rows]
    made = digest_index.digests(docs)
    early, late = made.where("doc_id % 3 = 0"), made.where("doc_id % 3 != 0 OR doc_id IS NULL")
    index = digest_index.add(digest_index.add(digest_index.empty_index(spark), early), late)
    assert state(index) == stated(all_rows)
    gone = digest_index.remove(index, made.where("doc_id < 30"))
    lost = {sha(t) for i, t in all_rows if i is not None and i < 30}
    assert state(gone) == {k: v for k, v in stated(all_rows).items() if k not in lost}
    found = digest_index.looked_up(gone, made)
    assert found.count() == len(rows) and found.where("copies IS NULL").count() == sum(sha(t) in lost for _, t in all_rows)
    assert state(digest_index.add(gone, digest_index.digests(nothing))) == state(gone)


def test_one_row_of_equal_texts_stays(docs, rows, nothing):
    best = {}
    for i, t, *_ in rows:
        best[sha(t)] = max(best.get(sha(t), -1), -1 if i is None else i)
    kept = digest_index.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(i for i, t, *_ in rows if best[sha(t)] == (-1 if i is None else i))
    assert digest_index.drop_copies(nothing).count() == 0


def test_every_document_of_a_folder_has_its_copies(spark, small_dir):
    table = pd.read_parquet(os.path.join(small_dir, "documents.parquet"))
    groups = table.assign(sha=table["text"].map(sha)).groupby("sha")["doc_id"]
    expected = {(i, max(g), len(g), i == max(g), k) for k, g in groups for i in g}
    found = digest_index.exact_copies(spark, small_dir)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert set(map(tuple, found.collect())) == expected and found.count() == len(table)


def test_nearest_centroid_equals_full_search():
    random = np.random.default_rng(3)
    for width, k, spread in ((64, 8, 500), (2, 40, 6), (1, 5, 3), (3, 1, 9)):
        points, centers = random.integers(-spread, spread, (3000, width)), random.integers(-spread, spread, (k, width))
        far = ((points[:, None] - centers) ** 2).sum(2)
        which, distance = centroids.nearest(points, centroids.SortedCentroids.of(centers))
        assert (which == far.argmin(1)).all() and (distance == far.min(1)).all()


def stated_clusters(vectors, k=8, rounds=10):
    rows = {i: np.floor(1024 * np.asarray(v, float)).astype(np.int64) for i, v in vectors if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    points = np.array(list(rows.values()))
    centers = np.array([rows[i] for i in sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]])
    for _ in range(rounds + 1):
        far = ((points[:, None] - centers) ** 2).sum(2)
        which, last = far.argmin(1), centers
        centers = np.array([points[which == c].sum(0) // (which == c).sum() if (which == c).any() else centers[c] for c in range(len(centers))])
    inertia = [int(far.min(1)[which == c].sum()) for c in range(len(last))]
    return {(i, c, int(d), inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, last[c])).encode()).hexdigest()) for i, c, d in zip(rows, which.tolist(), far.min(1))}


def test_clusters_equal_a_plain_run(spark, small_dir):
    table = pd.read_parquet(os.path.join(small_dir, "embeddings.parquet"))
    found = centroids.embedding_clusters(spark, small_dir)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert set(map(tuple, found.collect())) == stated_clusters(list(zip(table["vec_id"].tolist(), table["embedding"])))


def test_odd_vectors_are_left_out(spark):
    plain = [1.0] * 64
    odd = [(1, None), (2, []), (3, [1.0] * 63), (4, plain[:-1] + [None]), (5, plain[:-1] + [float("nan")]), (6, plain[:-1] + [float("inf")])]
    good = [(7, plain), (8, plain), (9, [-1e30] * 64), (None, [0.5] * 64)]
    schema = "vec_id long, embedding array<double>, cluster int, vector string"
    make = lambda rows: spark.createDataFrame([(*r, 1, "clashes") for r in rows], schema)
    found = centroids.cluster(make(odd + good))
    assert {r["id"] for r in found.collect()} == {7, 8, 9, None} and found.count() == 4
    assert centroids.cluster(make(odd)).count() == 0 and centroids.cluster(make([])).count() == 0
    assert found.where(F.col("distance") != 0).count() == 0


def stated_ranks(documents, items, top):
    """Scores by the formula, document by document."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in documents]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, length = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c, n in counted:
            m = 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top])}
    return out


@pytest.mark.parametrize("leaf, top", [(4096, 5), (7, 3), (7, 50)])
def test_ranks_equal_the_formula(spark, rows, nothing, monkeypatch, leaf, top):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", leaf)
    documents = [(n, r[1]) for n, r in enumerate(rows)]
    items = [(i, r[1]) for i, r in enumerate(rows[::4])] + [(900, None), (901, " .,"), (902, "nowhere"), (903, "É Two TA")]
    docs = spark.createDataFrame([(*d, 0, "clashes") for d in documents], "doc_id long, text string, query int, score string").repartition(3)
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = ranked_search.best_documents(docs, table, top)
    assert Counter(map(tuple, found.collect())) == Counter(stated_ranks(documents, items, top))
    assert ranked_search.best_documents(nothing, table).count() == 0
    assert ranked_search.best_documents(docs, table.where("false")).count() == 0


def test_benchmark_items_find_their_documents(spark, small_dir):
    documents, items = (pd.read_parquet(os.path.join(small_dir, f"{n}.parquet")) for n in ("documents", "benchmark"))
    found = ranked_search.benchmark_matches(spark, small_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, found.collect())) == stated_ranks(list(zip(documents["doc_id"].tolist(), documents["text"])), list(zip(items["item_id"].tolist(), items["text"])), 50)
