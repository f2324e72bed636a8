"""Quality rules: counts of repeated and odd content, and n-gram perplexity.

The language model is an interpolated modified Kneser-Ney model of byte
n-grams. Spark counts the n-grams of all texts; tasks combine their own counts
first, so what is shuffled is a few n-grams per task and not the corpus. The
model is a sorted array of n-gram hashes with log-probabilities for each order.
Every task gets the ``max_grams`` most frequent n-grams of the highest order; the
rare rest stays in a Spark table and is joined to the texts that hold it. Lower
orders are whole: there are at most 256 ** (order - 1) shorter n-grams.

A document is rejected when its mean log-probability leaves the band of its
language. The band lies around the language's quartiles, so it needs no labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import bundle, extended, least_count, read, stage
from gurney.session import small

ORDER = 4
MAX_GRAMS = 4_000_000
#: Quartile distances that a language's band extends beyond its quartiles.
BAND_WIDTH = 2.0
#: Bytes of the language's median that a text's mean is blended with; short texts vary more by chance.
PRIOR_BYTES = 300

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True


def grams(chunk: T.Chunk, order: int) -> np.ndarray:
    """The last ``order`` bytes at every position as one integer, the newest lowest; texts begin with line ends."""
    data = chunk.data.astype(np.uint64)
    begin = np.repeat(chunk.offsets[:-1], np.diff(chunk.offsets))
    age = np.arange(len(data)) - begin
    out = data.copy()
    for back in range(1, order):
        older = np.full(len(data), 10, np.uint64)
        older[back:] = data[:-back] if back < len(data) else data[:0]
        out |= np.where(age >= back, older, np.uint64(10)) << np.uint64(8 * back)
    return out


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[heads], np.diff(np.append(heads, len(keys)))
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def count_grams(docs: DataFrame, order: int = ORDER, text_column: str = "text") -> DataFrame:
    """``gram, count`` over all texts."""

    def run(batches):
        keys, counts, held = [], [], 0
        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                k, c = _tally(grams(chunk, order))
                keys.append(k)
                counts.append(c)
                held += len(k)
                if held > 4_000_000:
                    k, c = _tally(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, held = [k], [c], 0
        if keys:
            k, c = _tally(np.concatenate(keys), np.concatenate(counts))
            for i in range(0, len(k), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(k[i:i + 100_000].view(np.int64)), pa.array(c[i:i + 100_000])], ["gram", "count"])

    found = docs.select(text_column).mapInArrow(run, "gram long, count long")
    return found.groupBy("gram").agg(F.sum("count").alias("count"))


class Model(NamedTuple):
    """For each order, sorted hashes of n-grams with log10 probabilities, and of contexts with log10 backoff weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]


def _discounts(n: list[int]) -> np.ndarray:
    """The three modified Kneser-Ney discounts, for counts of one, two and more, from how many n-grams occur once to four times."""
    n = [max(i, 1) for i in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [0.9, 1.8, 2.7])


def estimate(keys: np.ndarray, counts: np.ndarray, order: int) -> Model:
    """Modified Kneser-Ney estimates from the distinct n-grams of the highest order.

    Lower orders count in how many contexts an n-gram occurs. Every order's
    probability includes its share of the next lower one, down to an even
    distribution over 256 bytes, so each context's probabilities sum to 1.
    """
    levels = [_tally(keys, counts)]
    for n in range(order - 1, 0, -1):
        kept = levels[0][0] & np.uint64((1 << (8 * n)) - 1)
        levels.insert(0, _tally(kept, np.ones(len(kept), np.int64)))
    model = Model([], [])
    lower, below = np.full(1, 1 / 256), None
    for n, (k, c) in enumerate(levels, 1):
        cuts = _discounts([int((c == i).sum()) for i in range(1, 5)])[np.minimum(c, 3) - 1]
        context = k >> np.uint64(8)
        heads = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
        total = np.add.reduceat(c, heads)
        weight = np.add.reduceat(cuts, heads) / total
        each = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(k))))
        if n > 1:
            at = np.searchsorted(below, k & np.uint64((1 << (8 * (n - 1))) - 1))
            base = lower[at]
        else:
            base = lower[0]
        p = (c - cuts) / total[each] + weight[each] * base
        model.grams.append(_hashed(k, np.log10(p)))
        model.contexts.append(_hashed(context[heads], np.log10(weight)))
        lower, below = p, k
    return model


def _hashed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = T.mix(keys + np.uint64(1))
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, values = table
    if not len(hashes):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
    wanted = T.mix(keys + np.uint64(1))
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return hashes[at] == wanted, values[at]


def log_probabilities(model: Model, keys: np.ndarray) -> np.ndarray:
    """log10 probability of the newest byte of each n-gram after the older ones."""
    order = len(model.grams)
    out, left = np.zeros(len(keys)), np.arange(len(keys))
    for n in range(order, 0, -1):
        part = keys[left] & np.uint64((1 << (8 * n)) - 1)
        known, value = _find(model.grams[n - 1], part)
        out[left[known]] += value[known]
        left, part = left[~known], part[~known]
        if not len(left):
            return out
        seen, weight = _find(model.contexts[n - 1], part >> np.uint64(8))
        out[left] += np.where(seen, weight, 0)
    out[left] += np.log10(1 / 256)
    return out


def train(docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS, text_column: str = "text") -> tuple[Model, DataFrame | None] | None:
    """A model of all texts, or None if there is no text.

    With it come the n-grams that are too rare for the model, if any: ``gram``
    and ``share``, the part of its probability that its own count gives.
    """
    counted = stage(count_grams(docs, order, text_column), "gram-counts")
    shorter = counted.groupBy(F.col("gram").bitwiseAND((1 << (8 * (order - 1))) - 1).alias("gram")).agg(F.count("*").alias("count")).toArrow().to_pandas()
    if shorter.empty:
        return None
    lower = estimate(shorter["gram"].to_numpy().view(np.uint64), shorter["count"].to_numpy(), order - 1)
    one, two, more = map(float, _discounts(list(counted.agg(*[F.count_if(F.col("count") == i) for i in range(1, 5)]).first())))
    counted = counted.withColumn("context", F.shiftrightunsigned("gram", 8)).withColumn("cut", F.when(F.col("count") == 1, one).when(F.col("count") == 2, two).otherwise(more))
    contexts = stage(counted.groupBy("context").agg(F.sum("count").alias("total"), F.sum("cut").alias("cuts")), "gram-contexts")
    shares = counted.join(contexts, "context").select("gram", "count", ((F.col("count") - F.col("cut")) / F.col("total")).alias("share"))
    least = least_count(counted, "count", max_grams)
    common, before = shares.where(F.col("count") >= least).toArrow().to_pandas(), contexts.toArrow().to_pandas()
    weights = _hashed(before["context"].to_numpy().view(np.uint64), np.log10(before["cuts"].to_numpy() / before["total"].to_numpy()))
    keys = common["gram"].to_numpy().view(np.uint64)
    # Without n-grams of its own, the highest order gives what a context leaves to the lower ones.
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    rest = log_probabilities(Model([*lower.grams, none], [*lower.contexts, weights]), keys)
    model = Model([*lower.grams, _hashed(keys, np.log10(common["share"].to_numpy() + 10 ** rest))], [*lower.contexts, weights])
    return model, shares.where(F.col("count") < least).select("gram", "share") if least > 1 else None


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their row, and which of them are not the first there."""
    joint = T.mix(keys + T.mix(row.astype(np.uint64)))
    order = np.argsort(joint, kind="stable")
    same = joint[order][1:] == joint[order][:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return several, again


def content_counts(chunk: T.Chunk) -> dict[str, np.ndarray]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each text of a chunk."""
    found = T.words(chunk)
    counts, row = found.counts, found.row
    inside = ~T.SPACE[chunk.data]
    lengths = np.diff(chunk.offsets)
    chars = T.row_sums((inside & ((chunk.data & 0xC0) != 0x80)).astype(np.int64), lengths)
    grams5, at = T.windows(T.word_keys(chunk, found, fold=None), counts, 5)
    several, _ = _repeats(grams5, row[at])
    cover = np.zeros(len(row) + 1, np.int64)
    cover[at[several]] += 1
    cover[at[several] + 5] -= 1
    lines = T.words(chunk, NEWLINE)
    filled = np.concatenate(([0], np.cumsum(inside)))
    full = filled[lines.end] > filled[lines.start]
    keys = T.word_keys(chunk, lines, fold=None)[full]
    _, again = _repeats(keys, lines.row[full])
    return {
        "n_words": counts,
        "word_chars": chars,
        "n_symbols": T.row_sums(SYMBOLS[chunk.data].astype(np.int64), lengths),
        "n_dup_lines": np.bincount(lines.row[full][again], minlength=len(counts)),
        "n_repeat_words": T.row_sums((np.cumsum(cover)[:-1] > 0).astype(np.int64), counts),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score(docs: DataFrame, trained: tuple[Model, DataFrame | None] | None, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document``, with its content counts, ``n_bytes`` and ``log10``, the model's log10 probability."""
    model, rare = trained or (None, None)
    shared, joins = docs.sparkSession.sparkContext.broadcast(model), rare is not None

    def run(batches):
        for batch in batches:
            for chunk in T.chunks(batch.column(0).field(text_column)):
                found, lengths = content_counts(chunk), np.diff(chunk.offsets)
                keys = grams(chunk, len(shared.value.grams)) if len(chunk.data) else np.zeros(0, np.uint64)
                logs = log_probabilities(shared.value, keys) if len(keys) else np.zeros(0)
                columns = [batch.column(0).slice(chunk.first, chunk.last - chunk.first), *[pa.array(found[c]) for c in COUNTS], pa.array(lengths), pa.array(T.row_sums(logs, lengths))]
                if joins:
                    left = ~_find(shared.value.grams[-1], keys)[0] if len(keys) else np.zeros(0, bool)
                    ends = pa.array(np.concatenate(([0], np.cumsum(T.row_sums(left.astype(np.int64), lengths)))).astype(np.int32))
                    columns += [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (keys[left].view(np.int64), logs[left])]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["document", *COUNTS, "n_bytes", "log10", *(("rare", "rest") if joins else ())]
    rows = bundle(docs)
    scored = rows.mapInArrow(run, extended(rows, ", ".join(f"{c} long" for c in (*COUNTS, "n_bytes")) + ", log10 double" + (", rare array<long>, rest array<double>" if joins else "")))
    if not joins:
        return scored
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), "scored-by-common-grams")
    each = scored.select("row", F.explode(F.arrays_zip("rare", "rest")).alias("at")).select("row", F.col("at.rare").alias("gram"), F.col("at.rest").alias("rest"))
    more = each.join(rare, "gram").groupBy("row").agg(F.sum(F.log10(1 + F.col("share") / F.pow(F.lit(10.0), "rest"))).alias("more"))
    return scored.join(more, "row", "left").withColumn("log10", F.col("log10") + F.coalesce("more", F.lit(0.0))).drop("row", "rare", "rest", "more")


def judge(docs: DataFrame, order: int = ORDER, text_column: str = "text", lang_column: str = "lang", width: float = BAND_WIDTH) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, with counts and a verdict.

    ``base_failed`` marks texts with fewer than 10 words or with over a fifth
    of their words in repeated five-word windows. ``kept`` is true for the
    others if their mean log-probability per byte lies in the band of their
    language. All rows are returned; NULL, empty and blank texts have zero
    counts and fail; documents without a language share one band.
    """
    scored = stage(score(docs, train(docs, order, text_column=text_column), text_column), "scored-texts")
    scored = scored.withColumn("band", F.coalesce(F.col("document")[lang_column], F.lit("")))
    quartiles = F.percentile_approx(F.col("log10") / F.col("n_bytes"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    cuts = scored.where("n_bytes > 0").groupBy("band").agg(quartiles.alias("q"))
    reach = width * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(0.005))
    cuts = cuts.select("band", F.col("q")[1].alias("middle"), (F.col("q")[0] - reach).alias("low"), (F.col("q")[2] + reach).alias("high"))
    mean = (F.col("log10") + PRIOR_BYTES * F.col("middle")) / (F.col("n_bytes") + PRIOR_BYTES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = scored.join(small(cuts), "band", "left").withColumn("base_failed", failed).withColumn("mean_log10", mean)
    inside = F.coalesce(F.col("mean_log10").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.withColumn("kept", ~failed & inside).drop("band", "middle", "low", "high")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's content counts and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = judge(docs)
    return judged.select(F.col("document.doc_id").alias("doc_id"), *COUNTS, "base_failed", "kept", "mean_log10")
