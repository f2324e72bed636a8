"""Benchmark decontamination: which documents contain passages of test items.

An item's windows are its runs of ``size`` consecutive words; a shorter item is
one window. Containing a window means containing its rarest word at the right
distance, so that word is the only one to join on. Words are ranked by how
often they occur in the documents, the join finds the places of the rarest ones,
bounds drop places where the window would leave the text, and the words that
remain are compared one by one.

Items are taken in blocks of bounded size, each broadcast to one narrow pass
over the documents; documents are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import bundle, extended, read

#: Bytes of item texts in a block.
BLOCK_BYTES = 16 << 20

#: Words are runs of digits, letters and bytes beyond ASCII.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Windows(NamedTuple):
    """Distinct windows of one length, ordered by the fingerprint of their rarest word."""

    rare: np.ndarray
    place: np.ndarray
    words: np.ndarray
    item: np.ndarray


def item_windows(texts: pa.Array, size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word fingerprints of all windows and their items, by window length."""
    parts: dict[int, list] = {}
    for chunk in T.chunks(texts):
        found = T.words(chunk, BREAKS)
        keys, begin = T.word_keys(chunk, found), 0
        for i, n in enumerate(found.counts):
            if n:
                view = np.lib.stride_tricks.sliding_window_view(keys[begin:begin + n], min(n, size))
                parts.setdefault(min(int(n), size), []).append((view, np.full(len(view), chunk.first + i)))
            begin += n
    return {n: (np.concatenate([w for w, _ in p]), np.concatenate([i for _, i in p])) for n, p in parts.items()}


def word_counts(docs: DataFrame, vocabulary: np.ndarray, text_column: str) -> np.ndarray:
    """How often each of the sorted word fingerprints occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                keys = T.word_keys(chunk, T.words(chunk, BREAKS))
                at = np.minimum(np.searchsorted(shared.value, keys), len(total) - 1)
                total += np.bincount(at[shared.value[at] == keys], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["word", "n"])

    rows = docs.select(text_column).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def rank_windows(found: dict[int, tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray, counts: np.ndarray) -> list[Windows]:
    """Windows with the place of their rarest word."""
    out = []
    for words, item in found.values():
        place = np.argmin(counts[np.searchsorted(vocabulary, words)], axis=1)
        rare = words[np.arange(len(words)), place]
        order = np.argsort(rare, kind="stable")
        out.append(Windows(rare[order], place[order], words[order], item[order]))
    return out


def occurrences(keys: np.ndarray, counts: np.ndarray, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every occurrence of a window, and the window's number."""
    ends = np.cumsum(counts)
    low = np.searchsorted(index.rare, keys)
    hits = np.flatnonzero(index.rare[np.minimum(low, len(index.rare) - 1)] == keys)
    number = np.searchsorted(index.rare, keys[hits], "right") - low[hits]
    window = np.repeat(low[hits] - (np.cumsum(number) - number), number) + np.arange(number.sum())
    place = np.repeat(hits, number)
    text = np.searchsorted(ends, place, "right")
    begin = place - index.place[window]
    size = index.words.shape[1]
    fits = (begin >= (ends - counts)[text]) & (begin + size <= ends[text])
    begin, window = begin[fits], window[fits]
    for i in range(size):
        same = keys[begin + i] == index.words[window, i]
        begin, window = begin[same], window[same]
    return begin, window


def _search(rows: DataFrame, index: list[Windows], ids: np.ndarray, text_column: str, number: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((index, ids))

    def run(batches):
        index, ids = shared.value
        for batch in batches:
            for chunk in T.chunks(batch.column(0).field(text_column)):
                found = T.words(chunk, BREAKS)
                keys, counts = T.word_keys(chunk, found), found.counts
                ends = np.cumsum(counts)
                cover, pairs = np.zeros(len(keys) + 1, np.int64), []
                for part in index if len(keys) else []:
                    begin, window = occurrences(keys, counts, part)
                    np.add.at(cover, begin, 1)
                    np.add.at(cover, begin + part.words.shape[1], -1)
                    pairs.append(np.stack([np.searchsorted(ends, begin, "right"), part.item[window]], axis=1))
                hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                text = np.searchsorted(ends, hit, "right")
                pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
                lists = []
                for row, values in ((text, pa.array(hit - (ends - counts)[text])), (pairs[:, 0], pa.array(ids[pairs[:, 1]], pa.string()))):
                    offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets), values))
                old = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([*old.columns, pa.array(counts), *lists], [*old.schema.names, f"n_words{number}", f"hits{number}", f"items{number}"])

    return rows.mapInArrow(run, extended(rows, f"n_words{number} long, hits{number} array<long>, items{number} array<string>"))


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of ``docs`` as the struct ``document`` with the item passages in it.

    Adds ``n_words``, ``hits`` (positions of words inside an occurrence of a
    window) and ``items`` (ids of items with such windows, as sorted strings).
    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. NULL and blank texts have no words, and items without words
    have no windows. Items that share an id count as one; a NULL id is reported
    as an empty string. All rows are returned.
    """
    weight = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + weight // block_bytes
    items = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    rows = bundle(docs)
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).toArrow().to_pandas()
        found = item_windows(pa.array(block["text"], pa.string()), size)
        vocabulary = np.unique(np.concatenate([w.ravel() for w, _ in found.values()])) if found else np.zeros(0, np.uint64)
        index = rank_windows(found, vocabulary, word_counts(docs, vocabulary, text_column)) if found else []
        rows = _search(rows, index, block["id"].to_numpy(object), text_column, number)
    join = lambda name: F.array_sort(F.array_distinct(F.concat(*[f"{name}{i}" for i in range(blocks)])))
    return rows.select("document", F.col("n_words0").alias("n_words"), join("hits").alias("hits"), join("items").alias("items"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of words it shares with benchmark items, in windows of ten words."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
