"""A hashed maximum-entropy language model, trained and applied with Spark.

The model predicts each word from hashed features of the words before it: the
last word, the second and third last alone (skips), and the last two together.
Its softmax is factored. Every word belongs to one of 256 symbols, in 16 classes
of 16: the most frequent words are symbols of their own, all others share a
symbol with words of the same ending. The features choose a class and then a
symbol; within a symbol a word has its smoothed relative frequency. So a
prediction costs two small softmaxes whatever the vocabulary, and all
probabilities after a context sum to 1.

The features share a fixed number of weights, so they only tell what is common to
many contexts. What follows each single pair of words is counted exactly, in a
Spark table that grows with the texts. Of the n times that a word followed a pair,
all but the first count as evidence; the share of the first ones is left to the
softmax. So a pair after which nothing came twice changes no prediction.

Training passes run in parallel: every task improves its own copy of the weights
on all words of its texts, and the copies are averaged, weighted by words. Word
counts stay in a Spark table. Scoring looks the most frequent words and pairs up in
bounded arrays and joins the rare rest to the tables.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import least_count, read, shuffles_freed, stage

CLASSES = MEMBERS = 16
SYMBOLS = CLASSES * MEMBERS
FREQUENT = 128
BUCKETS = 1 << 12
#: How many of the features choose a symbol within its class: the constant one, the last word and the one before.
MEMBER_FEATURES = 3
#: Words whose counts every task gets; the others are joined.
COMMON_WORDS = 1 << 18
#: Pairs of words and words after them whose evidence every task gets; the others are looked up in their blocks.
COMMON_PAIRS = 1 << 18
#: About how many training tokens a block of pairs has.
PAIR_BLOCK = 1 << 20
FILTER_BITS = 1 << 28
#: Rare pairs of about so many tokens are sent to their blocks together.
PARCEL = 1 << 20
#: Texts are scored in so many turns: the tokens after rare pairs take most of the disk, and each turn deletes its own.
TURNS = 3
BATCH = 16384
RATE = 0.3
SMOOTH = 0.1
END = np.uint64(0x0E4D)

_TRAILING = np.zeros(256, bool)
_TRAILING[list(b".,;:!?")] = True


class Vocabulary(NamedTuple):
    """Sorted keys of common words with their counts; symbols of frequent words; sums over each symbol's words."""

    keys: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    symbols: np.ndarray
    base: np.ndarray
    tokens: int
    distinct: int


class Tokens(NamedTuple):
    """Words of a chunk with an end after each text."""

    keys: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def tokens(chunk: T.Chunk, endings: bool = True) -> Tokens:
    """The tokens of a chunk; without ``endings`` all of them have the same one."""
    found = T.words(chunk)
    ends = np.cumsum(found.counts)
    keys = np.insert(T.word_keys(chunk, found), ends, END)
    if not endings:
        return Tokens(keys, np.full(len(keys), FREQUENT), found.counts + 1)
    last = found.end - 1
    last = last - (_TRAILING[chunk.data[last]] & (last > found.start)) if len(last) else last
    ending = np.zeros(len(last), np.int64)
    for at in (last, last - 1, last - 2) if len(last) else ():
        ending = ending * 256 + np.where(at >= found.start, T.FOLD[chunk.data[at]], 0)
    ending = (T.mix(ending.astype(np.uint64)) % np.uint64(SYMBOLS - FREQUENT)).astype(np.int64) + FREQUENT
    return Tokens(keys, np.insert(ending, ends, FREQUENT), found.counts + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` over the texts in column ``text``."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                found = tokens(chunk)
                keys, first, n = np.unique(found.keys, return_index=True, return_counts=True)
                held.append(pd.DataFrame({"word": keys, "ending": found.endings[first], "n": n}))
                size += len(keys)
                if size > 3_000_000:
                    held = [pd.concat(held).groupby("word", as_index=False).agg({"ending": "first", "n": "sum"})]
                    size = 0
        if held:
            total = pd.concat(held).groupby("word", as_index=False).agg({"ending": "first", "n": "sum"})
            total["word"] = total["word"].to_numpy(np.uint64).view(np.int64)
            yield from pa.Table.from_pandas(total, preserve_index=False).to_batches(100_000)

    found = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counted: DataFrame) -> Vocabulary:
    common = counted.where(F.col("n") >= least_count(counted, "n", COMMON_WORDS)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    top = common.head(FREQUENT)
    sums = counted.where(~F.col("word").isin([int(w) for w in top["word"]])) if len(top) else counted
    sums = sums.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow().to_pandas()
    total = counted.agg(F.sum("n"), F.count("*")).first()
    base = np.full(SYMBOLS, SMOOTH)
    base[sums["ending"].to_numpy(np.int64)] += (sums["n"] + SMOOTH * sums["v"]).to_numpy(float)
    base[:len(top)] = top["n"].to_numpy(float)
    keys = common["word"].to_numpy(np.int64).view(np.uint64)
    order, frequent = np.argsort(keys), np.argsort(keys[:len(top)])
    return Vocabulary(keys[order], common["n"].to_numpy(np.int64)[order], keys[frequent], frequent, base, total[0] or 0, total[1])


def symbols(found: Tokens, words: Vocabulary) -> np.ndarray:
    if not len(words.frequent):
        return found.endings
    at = np.minimum(np.searchsorted(words.frequent, found.keys), len(words.frequent) - 1)
    return np.where(words.frequent[at] == found.keys, words.symbols[at], found.endings)


def words_before(found: Tokens) -> list[np.ndarray]:
    """The last, second last and third last word before each token; at the begin of a text a mark of their own."""
    age = np.arange(len(found.keys)) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
    past = []
    for back in (1, 2, 3):
        older = np.zeros(len(age), np.uint64)
        older[back:] = found.keys[:-back]
        past.append(np.where(age >= back, older, np.uint64(back)))
    return past


def features(found: Tokens) -> np.ndarray:
    """Hashed features of the words before each token, a row per feature; the first is always 0."""
    past = words_before(found)
    mixed = [past[0], past[1] + np.uint64(1 << 40), past[2] + np.uint64(1 << 41), past[0] * np.uint64(5) + past[1]]
    return np.stack([np.zeros(len(found.keys), np.int64), *[(T.mix(x) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1 for x in mixed]])


def pairs(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the two words before each token, and 32 bits of the token's own."""
    last, second = words_before(found)[:2]
    return T.mix(last * np.uint64(5) + second), (found.keys >> np.uint64(32)).astype(np.uint32)


def _search(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted array ``ordered``, which is not empty, and where."""
    # Sorted keys are found several times faster than scattered ones.
    order, at = np.argsort(keys), np.empty(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(ordered, keys[order]), len(ordered) - 1)
    return ordered[at] == keys, at


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each distinct one begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _dealt(block: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """A row per block with its part of each column as bytes."""
    order = np.argsort(block, kind="stable")
    names, first = np.unique(block[order], return_index=True)
    parts = [[part.tobytes() for part in np.split(values[order], first[1:])] if len(order) else [] for values in columns]
    return [pa.array(names.astype(np.int32)), *[pa.array(part, pa.binary()) for part in parts]]


def _block(pair: np.ndarray, blocks: int) -> np.ndarray:
    return (pair % np.uint64(blocks)).astype(np.min_scalar_type(blocks))


def _joined(rows: pd.DataFrame, **columns: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in columns.items()]


def _place(pair: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each pair in its block's part of a bitmap."""
    return ((pair >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)


def _step(total: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(total) * 8).astype(np.int16)


def filter_bits(blocks: int) -> int:
    return 8 * max(1, min(PAIR_BLOCK, FILTER_BITS // blocks) // 8)


def count_pairs(docs: DataFrame, blocks: int) -> DataFrame:
    """Evidence of all pairs of words in column ``text`` after which some word came more than once.

    Pairs are dealt over ``blocks`` rows by their key. A row's ``keys`` are
    those of pairs and of words that came more than once after one, ``sizes``
    says how often the pair occurs, in eighths of a power of two. For a pair, ``shares`` has the log10 of what
    it leaves to the softmax, so it is negative. For a word after a pair, it has
    the word's own share divided by that. ``bitmap`` marks the pairs, and
    ``steps`` counts the keys by size.
    """
    bits = filter_bits(blocks)

    def run(batches):
        held, size = [], 0

        def tally():
            pair, word = (np.concatenate(part) for part in zip(*held))
            order, heads = _groups(T.mix(pair + word))
            n = np.diff(np.append(heads, len(order))).astype(np.int32)
            pair, word = pair[order[heads]], word[order[heads]]
            return pa.RecordBatch.from_arrays(_dealt(_block(pair, blocks), pair, word, n), ["block", "pairs", "words", "n"])

        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                held.append(pairs(tokens(chunk, endings=False)))
                size += len(held[-1][0])
                if size > 1_500_000:
                    yield tally()
                    held, size = [], 0
        if size:
            yield tally()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pair, word, n = _joined(rows, pairs=np.uint64, words=np.uint32, n=np.int32)
        follower = T.mix(pair + word)
        order, heads = _groups(follower)
        pair, follower, n = pair[order[heads]], follower[order[heads]], np.add.reduceat(n[order].astype(np.int64), heads)
        order, heads = _groups(pair)
        total, different = np.add.reduceat(n[order], heads), np.diff(np.append(heads, len(order)))
        again, several = n[order] > 1, total > different
        pair = pair[order[heads]][several]
        keys = np.concatenate((pair, follower[order][again]))
        sizes = _step(np.concatenate((total[several], np.repeat(total, different)[again])))
        shares = np.concatenate((np.log10(different[several] / total[several]), ((n[order] - 1) / np.repeat(different, different))[again]))
        marks = np.zeros(bits, bool)
        marks[_place(pair, bits)] = True
        order = np.argsort(keys)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "keys": [keys[order].tobytes()], "sizes": [sizes[order].tobytes()], "shares": [shares[order].astype(np.float32).tobytes()],
                             "bitmap": [np.packbits(marks, bitorder="little").tobytes()], "steps": [np.bincount(sizes).tolist()]})

    counted = docs.select("text").mapInArrow(run, "block int, pairs binary, words binary, n binary")
    return counted.groupBy("block").applyInPandas(merge, "block int, keys binary, sizes binary, shares binary, bitmap binary, steps array<long>")


class Evidence(NamedTuple):
    """Sorted keys of pairs and of words after them, with their shares; see :func:`count_pairs`."""

    keys: np.ndarray
    shares: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are here, and their shares."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        known, at = _search(self.keys, keys)
        return known, self.shares[at]

    def gains(self, pair: np.ndarray, word: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are here, and what their counts add to the log10 probabilities of the words after them."""
        known, left = self.find(pair)
        gain = np.where(known, left, 0).astype(float)
        at = np.flatnonzero(known)
        again, share = self.find(T.mix(pair[at] + word[at]))
        at = at[again]
        gain[at] += np.log10(1 + share[again] / 10.0 ** logs[at])
        return known, gain


def common_evidence(counted: DataFrame) -> Evidence:
    """The evidence of the most frequent pairs, at most ``COMMON_PAIRS`` keys."""
    seen, least = 0, 0
    for row in counted.select(F.posexplode("steps").alias("step", "n")).groupBy("step").agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect():
        seen += row["n"]
        if seen > COMMON_PAIRS:
            least = row["step"] + 1
            break

    def frequent(batches):
        for batch in batches:
            for keys, sizes, shares in zip(*(c.to_pylist() for c in batch.columns)):
                kept = np.frombuffer(sizes, np.int16) >= least
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)[kept]), pa.array(np.frombuffer(shares, np.float32)[kept])], ["key", "share"])

    found = counted.select("keys", "sizes", "shares").mapInArrow(frequent, "key long, share float").toArrow().to_pandas()
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Evidence(keys[order], found["share"].to_numpy(np.float32)[order])


def pair_bitmap(counted: DataFrame, blocks: int) -> np.ndarray:
    """A row per block with a bit for each of its pairs; others may share these bits."""
    out = np.zeros((blocks, filter_bits(blocks) // 8), np.uint8)
    for block, bitmap in zip(*(c.to_pylist() for c in counted.select("block", "bitmap").toArrow().columns)):
        out[block] = np.frombuffer(bitmap, np.uint8)
    return out


def marked(bitmap: np.ndarray, pair: np.ndarray) -> np.ndarray:
    place = _place(pair, 8 * bitmap.shape[1])
    return (bitmap[_block(pair, len(bitmap)), place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class Parcel:
    """Tokens whose pairs are looked up in their blocks, each with its text's ``row``."""

    KINDS = {"row": np.int64, "pair": np.uint64, "next": np.uint32, "log": np.float32}

    def __init__(self, blocks: int) -> None:
        self.blocks, self.held, self.size = blocks, [], 0

    def add(self, *columns: np.ndarray) -> None:
        self.held.append([np.asarray(c, kind) for c, kind in zip(columns, self.KINDS.values())])
        self.size += len(columns[0])

    def dealt(self) -> tuple[list[pa.Array], int]:
        """A row per block with its tokens as bytes, and the number of rows; the parcel is empty then."""
        columns = [np.concatenate(part) for part in zip(*self.held)] if self.held else [np.zeros(0, kind) for kind in self.KINDS.values()]
        self.held, self.size = [], 0
        out = _dealt(_block(columns[1], self.blocks), *columns)
        return out, len(out[0])


ASKED = "parcel long, block int, row binary, pair binary, next binary, log binary, texts binary"
ANSWERED = "parcel long, row binary, gain binary, texts binary"


def look_up(asked: DataFrame, counted: DataFrame) -> DataFrame:
    """What the counts of pairs add to the tokens in ``asked``, summed over each text's tokens of a parcel and block.

    A row has the tokens of a parcel that belong to one block, as bytes. What is in ``texts`` is handed on.
    """

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        columns = {name: asked[name].to_pylist() for name in Parcel.KINDS}
        row, pair, word, log = (np.frombuffer(b"".join(columns[name]), kind) for name, kind in Parcel.KINDS.items())
        keys, shares = (np.frombuffer(b"".join(counted[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("shares", np.float32)))
        known, gain = Evidence(keys, shares).gains(pair, word, log)
        part = np.repeat(np.arange(len(asked)), [len(r) // 8 for r in columns["row"]])[known]
        row, gain = row[known], gain[known]
        first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])))) if len(row) else np.zeros(0, np.int64)
        cuts = np.searchsorted(part[first], np.arange(1, len(asked)))
        sums = np.add.reduceat(gain, first) if len(first) else gain
        rows, gains = ([piece.tobytes() for piece in np.split(values, cuts)][:len(asked)] for values in (row[first], sums))
        return pa.table({"parcel": asked["parcel"], "row": pa.array(rows, pa.binary()), "gain": pa.array(gains, pa.binary()), "texts": asked["texts"]})

    return asked.groupBy("block").cogroup(counted.select("block", "keys", "shares").groupBy("block")).applyInArrow(answer, ANSWERED)


def summed(rows: list[bytes], gains: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of answers, and the sum of each one's gains."""
    row, place = np.unique(np.frombuffer(b"".join(rows), np.int64), return_inverse=True)
    return row, np.bincount(place, np.frombuffer(b"".join(gains), np.float64), len(row))


def start_weights(words: Vocabulary) -> list[np.ndarray]:
    """Weights with which every context predicts the overall frequencies.

    The first array has a row per feature and a column per class; the second a
    row per class and feature and a column per member.
    """
    classes, members = np.zeros((BUCKETS, CLASSES), np.float32), np.zeros((CLASSES * BUCKETS, MEMBERS), np.float32)
    share = words.base.reshape(CLASSES, MEMBERS)
    classes[0] = np.log(share.sum(axis=1))
    members[::BUCKETS] = np.log(share)
    return [classes, members]


def _softmax(table: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Probabilities, a row per choice and a column per token."""
    x = table.take(active[0], axis=0)
    for f in active[1:]:
        x += table.take(f, axis=0)
    x = np.ascontiguousarray(x.T)
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def _active(on: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two weight arrays that count for each token."""
    return on, on[:MEMBER_FEATURES] + target // MEMBERS * BUCKETS


def log10_symbols(weights: list[np.ndarray], on: np.ndarray, target: np.ndarray) -> np.ndarray:
    """log10 probability of each target symbol: that of its class times that within the class."""
    out = np.zeros(len(target))
    for low in range(0, len(target), BATCH):
        part = target[low:low + BATCH]
        for table, active, wanted in zip(weights, _active(on[:, low:low + BATCH], part), (part // MEMBERS, part % MEMBERS)):
            out[low:low + BATCH] += np.log10(_softmax(table, active)[wanted, np.arange(len(part))])
    return out


def improve(weights: list[np.ndarray], squares: list[np.ndarray], on: np.ndarray, target: np.ndarray) -> None:
    """One gradient step on a batch, with a step size per weight that falls with its past gradients."""
    for table, past, active, wanted in zip(weights, squares, _active(on, target), (target // MEMBERS, target % MEMBERS)):
        slope = _softmax(table, active)
        slope[wanted, np.arange(len(target))] -= 1
        # Only weights that some token uses change.
        used = np.zeros(len(table), bool)
        used[active] = True
        rows = np.flatnonzero(used)
        at = (np.cumsum(used) - 1)[active].ravel()
        step, errors = np.empty((len(rows), len(slope)), np.float32), np.empty(active.shape)
        for choice, error in enumerate(slope):
            errors[:] = error
            step[:, choice] = np.bincount(at, errors.ravel(), len(rows))
        total = past[rows] + step * step
        past[rows] = total
        table[rows] -= RATE * step / np.sqrt(total + 1)


def train(docs: DataFrame, words: Vocabulary, passes: int = 1) -> list[np.ndarray]:
    """Weights after ``passes`` parallel passes over the texts in column ``text``."""
    spark, weights, block = docs.sparkSession, start_weights(words), 1 << 16
    for _ in range(passes):
        shared = spark.sparkContext.broadcast((weights, words))

        def run(batches):
            weights, words = shared.value
            own, squares, seen = [w.copy() for w in weights], [np.zeros_like(w) for w in weights], 0
            for batch in batches:
                for chunk in T.chunks(batch.column(0)):
                    found = tokens(chunk)
                    on, target = features(found), symbols(found, words)
                    steps = -(-len(target) // BATCH)
                    for i in range(steps):
                        improve(own, squares, np.ascontiguousarray(on[:, i::steps]), target[i::steps])
                    seen += len(target)
            if seen:
                flat = np.concatenate([w.ravel() for w in own]) * np.float32(seen)
                blobs = [flat[i:i + block].tobytes() for i in range(0, len(flat), block)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blobs)), pa.int32()), pa.array([seen] * len(blobs), pa.int64()), pa.array(blobs, pa.binary())], ["block", "seen", "weights"])

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(blob, np.float32).astype(np.float64) for blob in rows["weights"])
            return pd.DataFrame({"block": rows["block"].iloc[:1], "weights": [(total / rows["seen"].sum()).astype(np.float32).tobytes()]})

        copies = docs.select("text").mapInArrow(run, "block int, seen long, weights binary")
        with shuffles_freed(spark):
            merged = copies.groupBy("block").applyInPandas(average, "block int, weights binary").toArrow().to_pandas().sort_values("block")
        if len(merged):
            flat = np.frombuffer(b"".join(merged["weights"]), np.float32)
            first = weights[0].size
            weights = [flat[:first].reshape(weights[0].shape), flat[first:].reshape(weights[1].shape)]
    return weights


def score_texts(docs: DataFrame, learn_from: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probabilities of all texts under a model of ``learn_from``.

    Returns one row per row of ``docs``: ``id, n_tokens, n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``unigram`` (the score by
    smoothed word frequencies alone) and ``score``. A text's words are
    followed by an end, so NULL and empty texts have one token. With no
    training texts every word is unknown.
    """
    spark = docs.sparkSession
    learn_from = learn_from.select(F.col(text_column).alias("text"))
    counted = stage(count_words(learn_from), "word-counts")
    words = vocabulary(counted)
    blocks = words.tokens // PAIR_BLOCK + 1
    followed = stage(count_pairs(learn_from, blocks), "pair-counts")
    shared = spark.sparkContext.broadcast((train(learn_from, words), words, common_evidence(followed), pair_bitmap(followed, blocks)))
    total = float(np.log10(words.tokens + SMOOTH * (words.distinct + 1)))

    def run(batches):
        weights, words, common, bitmap = shared.value
        parcel, texts = Parcel(blocks), []

        def sent():
            """The parcel's tokens by block, and a row with all its texts."""
            tokens, n = parcel.dealt()
            table = pa.Table.from_batches(texts)
            first = table["row"][0].as_py()
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, table.schema) as out:
                out.write_table(table)
            block = pa.array([first % blocks], pa.int32())
            parts = [pa.concat_arrays([part, pa.array([end], part.type)]) for part, end in zip(tokens, (block[0].as_py(), b"", b"", b"", b""))]
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array([first] * (n + 1), pa.int64()), *parts, pa.array([None] * n + [packed.getvalue().to_pybytes()], pa.binary())],
                                              ["parcel", "block", "row", "pair", "next", "log", "texts"])

        seen = 0
        for batch in batches:
            for chunk in T.chunks(batch.column(2)):
                found = tokens(chunk)
                symbol = symbols(found, words)
                logs = log10_symbols(weights, features(found), symbol)
                known, frequency = np.zeros(len(symbol), bool), np.zeros(len(symbol))
                if len(words.keys):
                    known, at = _search(words.keys, found.keys)
                    frequency = np.where(known, np.log10(words.counts + SMOOTH)[at], 0)
                within = np.where(symbol < FREQUENT, -frequency, -np.log10(words.base)[symbol])
                logs += within
                pair, word = pairs(found)
                counted = np.flatnonzero(marked(bitmap, pair))
                settled, gain = common.gains(pair[counted], word[counted], (logs + frequency)[counted])
                settled &= known[counted]
                logs[counted[settled]] += gain[settled]
                asked = np.zeros(len(pair), bool)
                asked[counted[~settled]] = True
                later = np.where(asked, pair, np.uint64(0)).view(np.int64)
                offsets = pa.array(np.concatenate(([0], np.cumsum(T.row_sums((~known).astype(np.int64), found.counts)))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(part[~known])) for part in (found.keys.view(np.int64), later, word.view(np.int32), logs.astype(np.float32))]
                values = [found.counts, T.row_sums(known.astype(np.int64), found.counts), T.row_sums(frequency, found.counts), T.row_sums(logs, found.counts)]
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                texts.append(pa.RecordBatch.from_arrays([*rows.columns[:2], *map(pa.array, values), *lists], scored_columns))
                asked &= known
                parcel.add(np.repeat(rows.column(0).to_numpy(), found.counts)[asked], pair[asked], word[asked], (logs + frequency)[asked])
                seen += len(pair)
                if seen >= PARCEL:
                    yield sent()
                    seen = 0
        if texts:
            yield sent()

    def together(answers: pa.Table) -> pa.Table:
        """The texts of a parcel with what the counts of pairs add to their scores."""
        with pa.ipc.open_stream(answers["texts"].drop_null()[0].as_buffer()) as packed:
            texts = packed.read_all()
        row, gain = summed(*(answers[name].to_pylist() for name in ("row", "gain")))
        context = texts["context"].to_numpy().copy()
        context[np.searchsorted(texts["row"].to_numpy(), row)] += gain
        return texts.set_column(texts.column_names.index("context"), "context", pa.array(context))

    def deal(batches):
        for batch in batches:
            parcel = Parcel(blocks)
            row, pair, word, log = (c.to_numpy() for c in batch.columns)
            order = np.argsort(row, kind="stable")
            parcel.add(row[order], pair.view(np.uint64)[order], word.view(np.uint32)[order], log[order])
            parts, n = parcel.dealt()
            yield pa.RecordBatch.from_arrays([pa.array([0] * n, pa.int64()), *parts, pa.nulls(n, pa.binary())], ["parcel", "block", "row", "pair", "next", "log", "texts"])

    def gained(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in summed(*(batch.column(k).to_pylist() for k in (1, 2)))], ["row", "gain"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored_columns = ["row", "id", "n_tokens", "n_known", "frequency", "context", "rare", "rare_pair", "rare_next", "rare_log"]
    scored_row = "row long, id long, n_tokens long, n_known long, frequency double, context double, rare array<long>, rare_pair array<long>, rare_next array<int>, rare_log array<float>"
    scored = None
    for turn in range(TURNS):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(TURNS)) == turn)
        part = part.select((F.monotonically_increasing_id() * TURNS + turn).alias("row"), "id", "text")
        answers = look_up(part.mapInArrow(run, ASKED), followed)
        new = stage(answers.groupBy("parcel").applyInArrow(together, scored_row), "scored")
        scored = new if scored is None else scored.union(new)
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "rare_pair", "rare_next", "rare_log"))).join(counted.select(F.col("word").alias("rare"), "n"), "rare", "left")
    rare = rare.withColumn("own", F.log10(F.coalesce("n", F.lit(0)) + SMOOTH))
    later = rare.where("rare_pair != 0").select("row", "rare_pair", "rare_next", (F.col("rare_log") + F.col("own")).cast("float").alias("log"))
    gains = stage(look_up(later.mapInArrow(deal, ASKED), followed), "rare-word-gains").mapInArrow(gained, "row long, gain double").groupBy("row").agg(F.sum("gain").alias("gain"))
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum("own").alias("rest"))
    joined = scored.select("row", "id", "n_tokens", "n_known", "frequency", "context").join(rare, "row", "left").join(gains, "row", "left").fillna(0, ["more", "rest", "gain"])
    frequency = F.col("frequency") + F.col("rest")
    return joined.select("id", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
                         (frequency - F.col("n_tokens") * total).alias("unigram"), (F.col("context") + frequency + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model that has not seen a tenth of them, chosen by a checksum of the id."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = lambda name: F.crc32(F.encode(F.coalesce(F.col(name).cast("string"), F.lit("")), "UTF-8")) % 10 == 0
    scored = score_texts(docs, docs.where(~held_out("doc_id")))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("unigram").alias("base_score"), "score")
