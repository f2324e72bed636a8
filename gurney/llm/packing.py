"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised in whole batches: a tokenizer that treats white space
as a boundary gives a word the same ids everywhere, so each distinct word is
encoded once and looked up afterwards.

Packing is hierarchical. Every task fits its pieces best-fit, longest first, and
closes the sequences that are nearly full. The emptiest sequences left over
become items of the next round, in which each task takes over the leftovers of
several; rounds go on until one task is left. What a task hands on is bounded,
so no round grows with the corpus.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import extended, read, stage

CAPACITY = 2048
TASK_ITEMS = 25_000
FAN_IN = 8

_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?")] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class WordIds:
    """Token ids of the words seen so far in a Python worker, as sorted arrays of at most ``limit`` words (about 20 MB)."""

    _made: dict[str, "WordIds"] = {}

    def __init__(self, path: str, limit: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    @classmethod
    def of(cls, path: str) -> "WordIds":
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and the number of ids of each."""
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        new = self._unknown(distinct)
        if len(self.keys) + new.sum() > self.limit:
            self._clear()
            new[:] = True
        if new.any():
            raw, at = data.tobytes(), first[new]
            words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(start[at].tolist(), end[at].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            place = np.searchsorted(self.keys, distinct[new])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place, lengths)
            self.keys = np.insert(self.keys, place, distinct[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))])
        word = np.searchsorted(self.keys, distinct)[inverse]
        lengths = self.lengths[word]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[word] - before, lengths) + np.arange(lengths.sum())], lengths


def _pieces_of_words(chunk: T.Chunk) -> T.Words:
    """Words, also cut before a stop that follows a letter or digit, where the tokenizer always cuts."""
    found = T.words(chunk)
    data = chunk.data
    cuts = np.flatnonzero(_STOPS[data[1:]] & _PLAIN[data[:-1]]) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    cuts = np.setdiff1d(cuts, found.start, assume_unique=True)
    start = np.sort(np.concatenate([found.start, cuts]))
    return T.Words(start, np.sort(np.concatenate([found.end, cuts])), np.diff(np.searchsorted(start, chunk.offsets)))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine, whose
    normalisation ignores case and white space. Each document's ids end with
    ``end_id``; only longer documents are cut. Returns ``id, piece, start,
    length, ids``, with the ids as little-endian unsigned 32-bit integers.
    NULL and blank texts have the end id alone.
    """

    def run(batches):
        words = WordIds.of(tokenizer)
        for batch in batches:
            for chunk in T.chunks(batch.column(1)):
                found = _pieces_of_words(chunk)
                literal = b"<|" in chunk.data.tobytes()
                keys = T.word_keys(chunk, found, None if literal else T.FOLD)
                ids, lengths = words.encode(chunk.data, found.start, found.end, keys)
                size = T.row_sums(lengths, found.counts)
                ids = np.insert(ids, np.cumsum(size), end_id).astype("<u4")
                size = size + 1
                cuts = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                ends = np.concatenate(([0], np.cumsum(length))) * 4
                for low in range(0, len(row), 4096):
                    part = slice(low, low + 4096)
                    some = ends[low:low + 4097]
                    blob = pa.BinaryArray.from_buffers(pa.binary(), len(some) - 1, [None, pa.py_buffer((some - some[0]).astype(np.int32)), pa.py_buffer(ids[some[0] // 4:some[-1] // 4])])
                    name = batch.column(0).take(pa.array(chunk.first + row[part]))
                    yield pa.RecordBatch.from_arrays([name, pa.array(piece[part], pa.int32()), pa.array(start[part]), pa.array(length[part]), blob], ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, extended(rows.select("id"), "piece int, start long, length long, ids binary"))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """A bin for every item, longest first into the fullest bin with room, and the bins' contents."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins, fill = 0, np.zeros(len(sizes), np.int64), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, number = capacity, len(fill)
            fill.append(0)
        fill[number] += size
        bins[i] = number
        room -= size
        if room:
            rooms[room].append(number)
            open_rooms |= 1 << room
    return bins, fill


def _fit(items: DataFrame, capacity: int, tasks: int, level: int, handed_on: int) -> DataFrame:
    """``items`` with ``bin``, its content ``fill`` and whether it is handed on (``open``); ``length`` is an item's size."""

    def run(frames):
        rows = pd.concat(list(frames), ignore_index=True)
        bins, fill = best_fit(rows["length"].to_numpy(), capacity)
        fill = np.array(fill, np.int64)
        emptiest = np.argsort(fill, kind="stable")[:handed_on]
        handed = np.zeros(len(fill), bool)
        handed[emptiest[fill[emptiest] < capacity - capacity // 64]] = True
        base = (level << 56) + (TaskContext.get().partitionId() << 32)
        yield rows.assign(bin=base + bins, fill=fill[bins], open=handed[bins])

    def guarded(frames):
        frames = [f for f in frames if len(f)]
        if frames:
            yield from run(frames)

    return items.repartition(tasks).mapInPandas(guarded, extended(items, "bin long, fill long, open boolean"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, task_items: int = TASK_ITEMS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity``.

    ``length`` holds a piece's size, from 1 to ``capacity``. Pieces of a
    sequence lie one behind the other from offset 0. All rows are returned;
    repeated rows are packed as often as they occur.
    """
    pieces = stage(pieces, "pieces")
    tasks = -(-max(pieces.count(), 1) // task_items)
    handed_on = task_items // FAN_IN
    packed = stage(_fit(pieces, capacity, tasks, 0, handed_on), "packed")
    left, level = packed.where("open").select("bin", F.col("fill").alias("length")).distinct(), 0
    packed = packed.withColumn("sequence_id", F.col("bin"))
    while tasks > 1:
        tasks, level = -(-tasks // FAN_IN), level + 1
        merged = stage(_fit(left.withColumnRenamed("bin", "item"), capacity, tasks, level, handed_on), "packed")
        packed = packed.join(merged.select(F.col("item").alias("sequence_id"), F.col("bin").alias("parent")), "sequence_id", "left")
        packed = packed.withColumn("sequence_id", F.coalesce("parent", "sequence_id")).drop("parent")
        left = merged.where("open").select("bin", F.col("fill").alias("length")).distinct()
    order = Window.partitionBy("sequence_id").orderBy("bin", *[c for c in ("id", "piece") if c in pieces.columns])
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return packed.select(*pieces.columns, "sequence_id", F.coalesce(before, F.lit(0)).alias("offset"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2,048 tokens."""
    pieces = token_pieces(read(spark, data_dir, "documents"), tokenizer_file())
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
