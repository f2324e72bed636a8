"""Packing, sharding, URL lists and components."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gurney.llm import kd_shards, packing, tables, url_lists
from gurney.llm import text as T
from gurney.llm.graph import components


def test_pieces_hold_the_ids_of_the_whole_text(docs, rows, nothing):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.update((i, n // 64, n, len(ids[n:n + 64]), ids[n:n + 64].tobytes()) for n in range(0, len(ids), 64))
    pieces = packing.token_pieces(docs, path, capacity=64)
    assert Counter((*r[:4], bytes(r[4])) for r in pieces.collect()) == expected
    assert packing.pack(packing.token_pieces(nothing, path)).count() == 0


def test_known_words_stay_within_their_limit():
    path = packing.tokenizer_file()
    known, whole = packing.WordIds(path, limit=40), Tokenizer.from_file(path)
    for n in range(30):
        words = [f"w{i * n % 97}x" for i in range(35)] + ["again"] * 3
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        chunk = T.Chunk(0, 1, data, np.array([0, len(data)]))
        found = T.words(chunk)
        ids, lengths = known.encode(data, found.start, found.end, T.word_keys(chunk, found))
        assert ids.tolist() == whole.encode(" ".join(words), add_special_tokens=False).ids and len(lengths) == 38
        assert len(known.keys) <= 40


def test_sequences_are_gapless_and_full(spark):
    sizes = np.random.default_rng(2).integers(1, 2049, 4000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(sizes)], "id long, piece int, length long")
    for task_items in (25_000, 500):
        placed = packing.pack(pieces, task_items=task_items).toPandas().sort_values(["sequence_id", "offset"])
        assert sorted(placed["length"]) == sorted(sizes)
        before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
        assert (before == placed["offset"]).all()
        assert placed.groupby("sequence_id")["length"].sum().max() <= 2048
        assert placed["sequence_id"].nunique() <= 1.03 * -(-sizes.sum() // 2048)


def test_shards_have_near_equal_bytes(spark, nothing):
    rows = [(i if i % 50 else None, "hot" if i % 3 else f"s{i % 7}", int(n)) for i, n in enumerate(np.random.default_rng(1).integers(1, 200, 6000))]
    rows += [rows[1]] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed = kd_shards.kd_shards(docs, 7, ["source", "doc_id"]).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sums) == 7
    assert sums.max() - sums.min() < 5 * 200
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert kd_shards.kd_shards(nothing.withColumn("size", F.lit(1)), 4, ["source", "doc_id"]).count() == 0


def test_lists_hold_from_their_addition_to_their_removal(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = [("spam", "block", "Bad.example", "add", day(10)), ("spam", "block", "bad.example", "remove", day(100)), ("spam", "block", "bad.example", "add", day(200)),
               ("safe", "allow", "good.bad.example/docs", "add", day(0)), ("spam", "block", None, "add", day(0)), ("spam", "block", "x.example", "add", day(5)), ("spam", "block", "x.example", "remove", day(5))]
    visits = [("https://user@WWW.bad.example:80/a?b", day(9), True), ("https://www.bad.example", day(10), False), ("http://bad.example/", day(99), False), ("http://bad.example/", day(100), True),
              ("http://bad.example/", day(900), False), ("http://notbad.example/", day(20), True), ("http://good.bad.example/docs/1", day(20), True), ("http://good.bad.example/docs2", day(20), False),
              (None, day(20), True), ("http://bad.example/", None, True), ("http://x.example/", day(6), True), ("", day(20), True), ("http://bad.example/", day(99), False)]
    table = spark.createDataFrame(visits, "url string, fetched_at timestamp, kept boolean")
    judged = url_lists.judge_captures(table, spark.createDataFrame(changes, "list string, action string, pattern string, change string, changed_at timestamp"))
    assert judged.count() == len(visits)
    assert judged.where("capture.kept != kept").collect() == []


def test_url_prefixes_end_with_a_part_or_a_separator(spark):
    # Made-up entries and captures.
    at = dt.datetime(2024, 1, 5)
    urls = {"http://site.example/ads/": "/ads/", "https://u@SITE.example:8080/ads/ban/1.gif#top": "/ads/ /ads/ban", "http://site.example/ads": "", "http://site.example/a?id=7&x=1": "/a?id=7",
            "http://site.example/a?id=78": "", "http://other.example/ads/ban": "", "http://root.example": "root", "http://site.example?q=1": "/?q"}
    entries = ["site.example/ads/", "HTTP://Site.example:80/ads/ban", "site.example/a?id=7", "http://root.example/", "site.example?q"]
    changes = spark.createDataFrame([("l", "block", e, "add", at) for e in entries], "list string, action string, pattern string, change string, changed_at timestamp")
    judged = url_lists.judge_captures(spark.createDataFrame([(u, at) for u in urls], "url string, fetched_at timestamp"), changes)
    found = {r["url"]: r["blocked_by"] for r in judged.select("capture.url", "blocked_by").collect()}
    assert found == {u: ["l:root.example/"] if e == "root" else [f"l:site.example{x}" for x in e.split()] for u, e in urls.items()}


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (500, 500), (1, 0)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_staging_leaves_no_shuffle_files(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")

    before = files()
    rows = tables.stage(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    # Executors delete them in the background.
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert rows.count() == 10
