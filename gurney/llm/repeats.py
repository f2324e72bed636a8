"""Exact removal of repeated substrings: every byte inside a string of ``length`` bytes that occurs twice.

A corpus-wide suffix array would have to be sorted as a whole. Here each string
of ``length`` bytes goes to the place of its *anchor*, the k-gram in it with the
smallest fingerprint. Equal strings have equal anchors, so each anchor can be
worked on alone, and strings whose anchor occurs once need no work.

The strings around one anchor are found like repeats in a Burrows-Wheeler
transform. Occurrences are sorted by the text that follows the anchor, which
gives the lengths of their common prefixes. Breadth-first backward extension then
takes one more preceding byte at a time and splits the intervals of equal
occurrences; an interval that still holds two at the full length is a repeat.
Extension stops there, and intervals with one occurrence are dropped on the way.

An anchor may have more different surroundings than a task can hold, as at the
edges of a passage that a third of all documents share. Its strings then get a
longer one: they are parted by where the anchor lies in them, and each part is
known by the bytes that all of its strings have in common. Most surroundings are
then told apart and drop out; parts that are still too common are parted again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import bundle, extended, key_filter, partitions, passes, read, stage

ANCHOR_BYTES = 50
#: Different surroundings of an anchor, about 2 KB each, that one task may gather; at least a 100,000th of all.
FREQUENT = 100_000
#: How many neighbouring strings share a longer anchor, round by round.
PARTS = (48, 12, 3, 1)
FILTER_BITS = 1 << 27
_PLACE = np.uint64((1 << 24) - 1)


def anchors(chunk: T.Chunk, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, first start, number of strings, anchor's place and key, key of the run's bytes; and the prefix sums."""
    data, none = chunk.data, np.zeros(0, np.int64)
    prefix = T.prefix_keys(T.byte_keys(data))
    if len(data) < length:
        return (none, none, none, none, none.view(np.uint64), none.view(np.uint64), prefix)
    at = np.arange(len(data) - anchor + 1)
    mask = _PLACE if len(data) <= int(_PLACE) else np.uint64((1 << int(len(data)).bit_length()) - 1)
    keys = T.span_keys(prefix, at, at + anchor)
    lowest, have, want = (keys & ~mask) | at.astype(np.uint64), 1, length - anchor + 1
    while have < want:
        step = min(have, want - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    sizes = np.diff(chunk.offsets)
    inside = np.repeat(chunk.offsets[1:], sizes)[:len(lowest)] - np.arange(len(lowest)) >= length
    start = np.flatnonzero(inside)
    place = (lowest[start] & mask).astype(np.int64)
    heads = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)))) if len(start) else none
    number = np.diff(np.append(heads, len(start)))
    first, place = start[heads], place[heads]
    row = np.searchsorted(chunk.offsets, first, "right") - 1
    return row, first, number, place, keys[place], T.span_keys(prefix, first, first + number + length - 1), prefix


def parted(found: tuple[np.ndarray, ...], length: int, anchor: int, common: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The runs of :func:`anchors` with longer anchors where the key is among the ``common`` ones of a round.

    Strings are parted by the number of bytes before the anchor, which equal
    strings share, and not by their place in the run, which depends on the text around.
    """
    row, first, number, place, key, content, prefix = found
    for size, keys in zip(PARTS, common):
        often = np.isin(key.view(np.int64), keys)
        if not often.any():
            continue
        most, least = (place - first)[often], (place - first - number + 1)[often]
        parts = most // size - least // size + 1
        run = np.repeat(np.flatnonzero(often), parts)
        part = np.repeat(most // size + np.cumsum(parts) - parts, parts) - np.arange(parts.sum())
        high, low = np.minimum(np.repeat(most, parts), part * size + size - 1), np.maximum(np.repeat(least, parts), part * size)
        at = place[run]
        longer = T.span_keys(prefix, at - part * size, at - np.minimum(part * size + size - 1, length - anchor) + length)
        rest = ~often
        row, place, key = (np.concatenate([x[rest], y]) for x, y in ((row, row[run]), (place, at), (key, longer)))
        first, number = np.concatenate([first[rest], at - high]), np.concatenate([number[rest], high - low + 1])
        order = np.argsort(first, kind="stable")
        row, first, number, place, key = (x[order] for x in (row, first, number, place, key))
        content = T.span_keys(prefix, first, first + number + length - 1)
    return row, first, number, place, key, content, prefix


def repeated_windows(rows: pd.DataFrame, length: int, anchor: int) -> list[np.ndarray]:
    """For each run of strings around an anchor, which of its strings occur elsewhere among ``rows``.

    Columns: ``key`` (the anchor), ``content`` (key of the bytes), ``twice``
    (it stands for two or more equal runs), ``place`` (of the anchor in the
    text), ``number`` (of strings) and ``text``.
    """
    out = [np.zeros(n, bool) for n in rows["number"]]
    content, first, inverse, count = np.unique(rows["content"].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
    twice = (count > 1) | (np.bincount(inverse, rows["twice"].to_numpy(float)) > 0)
    for i in np.flatnonzero(twice[inverse]):
        out[i][:] = True
    part = rows.iloc[first].assign(twice=twice, row=first)
    part = part[part.groupby("key")["key"].transform("size") > 1]
    if part.empty:
        return out
    after = length - anchor
    place, number, weight, row = (part[c].to_numpy(np.int64) for c in ("place", "number", "twice", "row"))
    right = np.zeros((len(part), after), np.int16) - 1
    left = right.copy()
    for i, (text, at) in enumerate(zip(part["text"], place)):
        follows = np.frombuffer(text, np.uint8)[at + anchor:at + anchor + after]
        right[i, :len(follows)] = follows
        left[i, :at] = np.frombuffer(text, np.uint8)[:at][::-1]
    anchor_id = np.unique(part["key"].to_numpy(), return_inverse=True)[1]
    packed = np.ascontiguousarray((right + 1).astype(">u2")).view(f"V{2 * after}").ravel()
    order = np.lexsort((np.unique(packed, return_inverse=True)[1], anchor_id))
    place, number, weight, row, right, left, anchor_id = (x[order] for x in (place, number, weight, row, right, left, anchor_id))
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), after)
    common[anchor_id[1:] != anchor_id[:-1]] = -1
    interval, active = anchor_id.astype(np.int64), np.arange(len(row))
    for back in range(after + 1):
        if back:
            interval = interval * 512 + left[active, back - 1] + 1
            interval, size = np.unique(interval, return_inverse=True, return_counts=True)[1:]
            several = size[interval] > 1
            active, interval = active[several], interval[several]
            if not len(active):
                break
        follows = np.concatenate(([0], np.cumsum(common < after - back)))
        has = (place[active] >= back) & (place[active] - back < number[active])
        rows_here = active[has]
        equal, size = np.unique(interval[has] * (len(row) + 1) + follows[rows_here], return_inverse=True, return_counts=True)[1:]
        for i in rows_here[size[equal] > 1]:
            out[row[i]][place[i] - back] = True
    return out


def _spans(marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marks: list number, first mark and one past the last."""
    sizes = np.array([len(m) for m in marks], np.int64)
    flat = np.zeros(int(sizes.sum()) + len(marks) + 1, np.int8)
    begin = np.cumsum(sizes + 1) - sizes
    for b, m in zip(begin, marks):
        flat[b:b + len(m)] = m
    change = np.diff(flat)
    start, end = np.flatnonzero(change == 1) + 1, np.flatnonzero(np.append(change, -flat[-1]) == -1) + 1
    owner = np.searchsorted(begin, start, "right") - 1
    return owner, start - begin[owner], end - begin[owner]


def repeated_spans(docs: DataFrame, length: int = 200, anchor: int = ANCHOR_BYTES, frequent: int = FREQUENT, text_column: str = "text") -> DataFrame:
    """``text_key, start, end``: byte spans covered by strings of ``length`` bytes that start at two places or more.

    Spans of a text may touch or overlap. Texts are named by a key of their content.
    """
    spark = docs.sparkSession

    common: list[np.ndarray] = []

    def count(batches, common=common):
        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                key, content = parted(anchors(chunk, length, anchor), length, anchor, common)[4:6]
                keys, which, n = np.unique(key, return_inverse=True, return_counts=True)
                different = np.bincount(which[np.unique(content, return_index=True)[1]], minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(different)], ["key", "n", "different"])

    while True:
        counted = docs.select(text_column).mapInArrow(count, "key long, n long, different long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("different").alias("different"))
        counted = stage(counted.where("n > 1"), "anchors")
        total = counted.agg(F.sum("different")).first()[0] or 0
        often = counted.where(F.col("different") >= max(frequent, total // 100_000)).select("key")
        often = np.sort(often.toArrow().to_pandas()["key"].to_numpy(np.int64))
        if not len(often) or len(common) == len(PARTS):
            break
        common.append(often)
    # After the last round an anchor is the whole string, so one that is still common is a repeat.
    bits = key_filter(counted, "key", FILTER_BITS)
    shared = spark.sparkContext.broadcast((bits, common, often))
    columns = {"key": pa.int64(), "kind": pa.int32(), "text_key": pa.int64(), "start": pa.int64(), "number": pa.int64(), "place": pa.int64(), "content": pa.int64(), "twice": pa.bool_(), "text": pa.binary()}

    def candidates(batches):
        bits, common, whole = shared.value
        for batch in batches:
            names = batch.column(0).to_numpy()
            for chunk in T.chunks(batch.column(1)):
                row, first, number, place, key, content, _ = parted(anchors(chunk, length, anchor), length, anchor, common)
                signed = key.view(np.int64)
                kept = np.flatnonzero(passes(bits, signed))
                _, head, inverse, n = np.unique(content[kept], return_index=True, return_inverse=True, return_counts=True)
                raw, begin = chunk.data.tobytes(), chunk.offsets[row]
                out = []
                known = np.isin(signed[kept], whole)
                sure = kept[(n[inverse] > 1) | known]
                if len(sure):
                    joins = np.concatenate(([True], (row[sure][1:] != row[sure][:-1]) | (first[sure][1:] != (first + number)[sure][:-1])))
                    heads = np.flatnonzero(joins)
                    ends = (first + number)[sure][np.append(heads[1:], len(sure)) - 1]
                    for i, end in zip(sure[heads], ends):
                        out.append((int(signed[i]), 0, names[chunk.first + row[i]], first[i] - begin[i], end - first[i], 0, 0, True, None))
                for i, twice in zip(kept[head][~known[head]], n[~known[head]] > 1):
                    out.append((signed[i], 1, names[chunk.first + row[i]], first[i] - begin[i], number[i], place[i] - first[i], content.view(np.int64)[i], twice, raw[first[i]:first[i] + number[i] + length - 1]))
                for low in range(0, len(out), 20_000):
                    part = list(zip(*out[low:low + 20_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(part, columns.values())], list(columns))

    rows = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(candidates, "key long, kind int, text_key long, start long, number long, place long, content long, twice boolean, text binary")

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        sure, runs = (rows[rows["kind"] == k] for k in range(2))
        owner, first, last = _spans(repeated_windows(runs, length, anchor)) if len(runs) else (np.zeros(0, np.int64),) * 3
        names = np.concatenate([sure["text_key"], runs["text_key"].to_numpy()[owner]]).astype(np.int64)
        start = np.concatenate([sure["start"], runs["start"].to_numpy()[owner] + first]).astype(np.int64)
        end = np.concatenate([sure["start"] + sure["number"], runs["start"].to_numpy()[owner] + last]).astype(np.int64)
        return pd.DataFrame({"text_key": names, "start": start, "end": end + length - 1})

    tasks = 4 * partitions(spark)
    return found.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task")).applyInPandas(resolve, "text_key long, start long, end long")


def without_repeats(docs: DataFrame, length: int = 200, anchor: int = ANCHOR_BYTES, frequent: int = FREQUENT, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``document`` with what is left of its text.

    Adds ``n_bytes``, ``removed`` (maximal removed byte spans, in order) and
    ``kept`` (the remaining bytes; a cut may part a character). Repeats are
    judged on the whole input, so all copies of a string go, the first too.
    NULL and empty texts have no bytes. Repeated rows are each other's copies.
    """
    spans = repeated_spans(docs, length, anchor, frequent, text_column)
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = bundle(docs).withColumn("text_key", F.xxhash64(F.col("document")[text_column]))
    rows = rows.join(spans, "text_key", "left").select("document", "spans")

    def cut(batches):
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, marks in zip(batch.column(0).field(text_column), batch.column(1)):
                data = (value.as_py() or "").encode()
                merged = []
                for m in sorted((x["start"], x["end"]) for x in marks.as_py() or ()):
                    if merged and m[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], m[1])
                    else:
                        merged.append([*m])
                edges = [0, *(x for m in merged for x in m), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["document", "n_bytes", "removed", "kept"])

    return rows.mapInArrow(cut, extended(rows.select("document"), "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the bytes it loses to repeated strings of 200 bytes."""
    found = without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("document.doc_id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
