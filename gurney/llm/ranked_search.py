"""Ranked lexical search: the best documents of a corpus for every text of a query set.

Documents are indexed in leaves of a few thousand. A leaf keeps, for each query
term, the documents that hold it with the term's impact, and the largest impact.
For pairs of terms that a query asks for together it also keeps the intersection
of their lists as the largest joint impact. Rare terms seldom meet, so what a pair
can add to a score is mostly that of one of its terms, not the sum of both.

A search walks a query's pairs in the order of these bounds. Documents that hold
only terms of the weakest pairs can't reach the threshold and are never touched;
the others are dropped as soon as their score and the bounds still to come fall
short. Most leaves are left out as a whole. Results are exact.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import read, stage

LEAF_DOCUMENTS = 4096
#: Queries searched together; their terms are sent to every task.
QUERIES_AT_ONCE = 10_000
NO_ID = (1 << 63) - 1

#: Bytes between terms: all of ASCII but letters and digits.
BREAKS = np.arange(256) < 128
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_LEAF = "ids binary, lengths binary, ends binary, docs binary, times binary, holders array<long>, n_docs long, n_terms long"
_INDEX = "ids binary, ends binary, docs binary, impacts binary, single binary, joint binary, first boolean"


class Queries(NamedTuple):
    """Queries as numbers of terms; ``keys`` holds the terms' sorted fingerprints."""

    names: list
    terms: list[np.ndarray]
    keys: np.ndarray


class Plan(NamedTuple):
    """Term weights, all pairs of terms, and the pairs of each query (a single last term pairs with itself)."""

    weights: np.ndarray
    pairs: np.ndarray
    of_query: list[np.ndarray]


class Best(NamedTuple):
    """The best documents so far for one query, best first."""

    scores: np.ndarray
    ids: np.ndarray


def _array(raw: bytes, kind) -> np.ndarray:
    return np.frombuffer(raw, kind)


def read_queries(table: pa.Table) -> Queries:
    """Queries from a table ``id, text``; rows that share an id are one query. Those without a term are left out."""
    owner, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for chunk in T.chunks(table.column(1)):
        found = T.words(chunk, BREAKS)
        owner.append(chunk.first + found.row)
        keys.append(T.word_keys(chunk, found))
    owner, (keys, term) = np.concatenate(owner), np.unique(np.concatenate(keys), return_inverse=True)
    of: dict[object, list[np.ndarray]] = {}
    for number, name in enumerate(table.column(0).to_pylist()):
        of.setdefault(name, []).append(term[np.searchsorted(owner, number):np.searchsorted(owner, number, "right")])
    filled = {name: terms for name, parts in of.items() if len(terms := np.unique(np.concatenate(parts)))}
    return Queries(list(filled), list(filled.values()), keys)


def leaves(docs: DataFrame, queries: Queries, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' lists of query terms, term by term, with every document's length in terms."""
    size, known = len(queries.keys), queries.keys

    def leaf(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        base = np.cumsum([0, *[len(p[0]) for p in parts]])
        doc, term, times = np.concatenate([p[2] + b for p, b in zip(parts, base)]), *[np.concatenate([p[i] for p in parts]) for i in (3, 4)]
        order = np.argsort(term, kind="stable")
        holders = np.bincount(term, minlength=size)
        columns = [ids, lengths, np.concatenate(([0], np.cumsum(holders))), doc[order].astype(np.int32), times[order].astype(np.int32)]
        row = [pa.array([c.tobytes()], pa.binary()) for c in columns] + [pa.array([holders], pa.list_(pa.int64())), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
        return pa.RecordBatch.from_arrays(row, ["ids", "lengths", "ends", "docs", "times", "holders", "n_docs", "n_terms"])

    def run(batches):
        parts = []
        for batch in batches:
            names = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for chunk in T.chunks(batch.column(1)):
                found = T.words(chunk, BREAKS)
                keys = T.word_keys(chunk, found)
                at = np.minimum(np.searchsorted(known, keys), size - 1)
                hits = known[at] == keys
                code, times = np.unique(found.row[hits] * size + at[hits], return_counts=True)
                parts.append((names[chunk.first:chunk.last], found.counts.astype(np.int64), code // size, code % size, times))
                if sum(len(p[0]) for p in parts) >= LEAF_DOCUMENTS:
                    yield leaf(parts)
                    parts = []
        if parts:
            yield leaf(parts)

    return docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(run, _LEAF)


def plan(queries: Queries, n_docs: int, holders: np.ndarray) -> Plan:
    """Weigh terms by how few documents hold them, and pair each query's terms from the rarest on."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    numbers: dict[tuple[int, int], int] = {}
    of_query = []
    for terms in queries.terms:
        rarest = terms[np.argsort(-weights[terms], kind="stable")].tolist()
        rarest += rarest[-1:] * (len(rarest) % 2)
        of_query.append(np.array([numbers.setdefault(pair, len(numbers)) for pair in zip(rarest[::2], rarest[1::2])]))
    return Plan(weights, np.array(list(numbers), np.int64).reshape(-1, 2), of_query)


def index(found: DataFrame, made: Plan, n_docs: int, n_terms: int) -> DataFrame:
    """Leaves with impacts, every term's largest weighted impact and every pair's largest joint one (0 if they never meet)."""
    weights, pairs = made.weights, made.pairs

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends, docs, times = _array(row["ends"], np.int64), _array(row["docs"], np.int32), _array(row["times"], np.int32).astype(np.int64)
                length = 50 + 50 * _array(row["lengths"], np.int64) * n_docs // n_terms
                impacts = 1_000_000_000 * times // (1000 * times + 20 * length[docs])
                weighted = impacts * np.repeat(weights, np.diff(ends))
                single = np.zeros(len(weights), np.int64)
                held = np.flatnonzero(np.diff(ends))
                if len(held):
                    single[held] = np.maximum.reduceat(weighted, ends[held])
                joint, at = np.zeros(len(pairs), np.int64), np.full(len(length), -1)
                both = (single[pairs] > 0).all(1) & (pairs[:, 0] != pairs[:, 1])
                order = np.flatnonzero(both)
                for n in order[np.argsort(pairs[order, 0], kind="stable")].tolist():
                    (a, b), (c, d) = ends[pairs[n, 0]:pairs[n, 0] + 2], ends[pairs[n, 1]:pairs[n, 1] + 2]
                    at[docs[a:b]] = np.arange(a, b)
                    meet = at[docs[c:d]]
                    some = meet >= 0
                    if some.any():
                        joint[n] = (weighted[meet[some]] + weighted[c:d][some]).max()
                    at[docs[a:b]] = -1
                first = _array(row["ids"], np.int64)[:1].view(np.uint64)
                columns = [row["ids"], row["ends"], row["docs"], impacts.astype(np.int32).tobytes(), single.tobytes(), joint.tobytes()]
                yield pa.RecordBatch.from_arrays([*[pa.array([c], pa.binary()) for c in columns], pa.array([bool(T.mix(first)[0] % np.uint64(16) == 0)])], [x.split()[0] for x in _INDEX.split(", ")])

    return found.select("ids", "lengths", "ends", "docs", "times").mapInArrow(run, _INDEX)


def merged(a: Best, scores: np.ndarray, ids: np.ndarray, top: int) -> Best:
    scores, ids = np.concatenate([a.scores, scores]), np.concatenate([a.ids, ids])
    order = np.lexsort((ids, -scores))[:top]
    return Best(scores[order], ids[order])


def search_leaf(ends, docs, weighted, single, joint, pairs, n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a leaf that score at least ``least`` (above 0), and their scores.

    ``pairs`` are one query's rows of term numbers and ``joint`` their joint impacts.
    """
    bounds = np.maximum(single[pairs].max(1), joint)
    order = np.argsort(bounds, kind="stable")
    reach = np.cumsum(bounds[order])  # the most that documents with only these pairs can score
    if reach[-1] < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    weak = int(np.searchsorted(reach, least))
    score = np.zeros(n_docs, np.int64)
    for term in np.unique(pairs[order[weak:]]).tolist():
        a, b = ends[term], ends[term + 1]
        score[docs[a:b]] += weighted[a:b]
    left = np.flatnonzero(score)
    for n in range(weak - 1, -1, -1):
        left = left[score[left] + reach[n] >= least]
        if not len(left):
            break
        for term in set(pairs[order[n]].tolist()):
            a, b = int(ends[term]), int(ends[term + 1])
            if a == b:
                continue
            at = np.minimum(np.searchsorted(docs[a:b], left), b - a - 1)
            score[left] += np.where(docs[a:b][at] == left, weighted[a:b][at], 0)
    left = left[score[left] >= least]
    return left, score[left]


def search(indexed: DataFrame, made: Plan, top: int, known: dict[int, Best]) -> DataFrame:
    """The best documents of each task for every query, without those that can't be among the ``top``.

    ``known`` holds the best documents of some other leaves: what scores less than the last
    of them is out of reach.
    """
    weights, pairs = made.weights, made.pairs
    nothing = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def run(batches):
        own = [nothing] * len(made.of_query)
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends, docs = _array(row["ids"], np.int64), _array(row["ends"], np.int64), _array(row["docs"], np.int32)
                weighted = _array(row["impacts"], np.int32) * np.repeat(weights, np.diff(ends))
                single, joint = _array(row["single"], np.int64), _array(row["joint"], np.int64)
                for q, numbers in enumerate(made.of_query):
                    least = max([1, *[int(b.scores[top - 1]) for b in (own[q], known.get(q, nothing)) if len(b.scores) >= top]])
                    at, scores = search_leaf(ends, docs, weighted, single, joint[numbers], pairs[numbers], len(ids), least)
                    if len(at):
                        own[q] = merged(own[q], scores, ids[at], top)
        for q, best in enumerate(own):
            if q in known and len(known[q].scores) >= top:
                last = (known[q].scores[top - 1], known[q].ids[top - 1])
                good = (best.scores > last[0]) | ((best.scores == last[0]) & (best.ids < last[1]))
                best = Best(best.scores[good], best.ids[good])
            if len(best.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best.ids), q)), pa.array(best.ids), pa.array(best.scores)], ["query", "id", "score"])

    return indexed.drop("first").mapInArrow(run, "query long, id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for every item: ``item_id, rank, doc_id, score``.

    Only documents with a score above 0 are returned; equal scores rank by
    ascending id, rows without an id last. Texts that are NULL or hold no letter
    or digit match nothing and don't count as documents. Repeated rows are
    documents of their own; items that share an id are searched as one text.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").alias("text")).distinct()
    blocks = -(-texts.count() // QUERIES_AT_ONCE)
    out = spark.createDataFrame([], f"item_id {texts.schema['id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        queries = read_queries(texts.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        if not queries.names:
            continue
        found = stage(leaves(docs, queries, id_column, text_column), "search-leaves")
        n_docs, n_terms = found.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        holders = np.zeros(len(queries.keys), np.int64)
        for term, n in found.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col")).collect():  # one row per query term
            holders[term] = n
        made = plan(queries, n_docs, holders)
        indexed = stage(index(found, made, n_docs, n_terms), "search-index")
        some = stage(_ranked(search(indexed.where("first"), made, top, {}), top), "search-results")
        known: dict[int, Best] = {}
        for q, rows in some.toPandas().sort_values("rank").groupby("query"):
            known[int(q)] = Best(rows["score"].to_numpy(np.int64), rows["id"].to_numpy(np.int64))
        rest = search(indexed.where("NOT first"), made, top, known)
        names = spark.createDataFrame(list(enumerate(queries.names)), f"query long, item_id {texts.schema['id'].dataType.simpleString()}")
        best = _ranked(some.drop("rank").unionByName(rest), top).join(F.broadcast(names), "query")
        out = out.unionByName(best.select("item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
