"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Every document becomes the set of 64-bit fingerprints of its word shingles.
Documents with equal sets are one class from then on, so thousands of copies
cost no more than one. The join then runs in three steps:

1. *Families.* Minimum hashes, grouped into bands, bring together classes that
   may be similar. The number of bands follows from the threshold so that a
   pair at the threshold is missed with a probability below 1e-12, far less
   often than 64-bit fingerprints of a large corpus collide.
2. *Tiles.* Each family is cut into tiles by set size. Sets whose sizes differ
   by more than the threshold allows cannot be similar, so a tile is compared
   only with itself and the next size band. A band with many classes is cut
   into several tiles, whose pairs are spread over tasks.
3. *Comparison.* Within a pair of tiles a hashed bitmap per set bounds the
   overlap from above: every bit in which two bitmaps differ stands for a
   shingle that only one set has. Pairs that pass are compared exactly on the
   sorted fingerprints, unless earlier links already connect them.

The links kept are a spanning forest of all links, so their number grows with
the number of classes, never with the pairs in a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.graph import components
from gurney.llm.tables import key_filter, partitions, passes, read, stage

#: Minimum hashes in a band, and the accepted probability of missing a pair at the threshold.
BAND_ROWS = 4
MISS = 1e-12
BITMAP_WORDS = 16
TILE_SETS = 2048
#: Bits of the filter that keeps most texts without a family out of the second reading.
FILTER_BITS = 1 << 26


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))


def shingle_sets(chunk: T.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text of a chunk, end to end, and their counts.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; one without words has none.
    """
    found = T.words(chunk)
    keys = T.word_keys(chunk, found)
    grams, at = T.windows(keys, found.counts, size)
    made = np.maximum(found.counts - size + 1, 0)
    short = (found.counts > 0) & (made == 0)
    if short.any():
        ends = np.cumsum(found.counts)[short]
        prefix = T.prefix_keys(keys)
        whole = T.span_keys(prefix, ends - found.counts[short], ends)
        grams = np.insert(grams, np.cumsum(made)[short], whole)
        made = made + short
    parts, counts, begin = [], np.zeros(len(made), np.int64), 0
    for i, n in enumerate(made):
        part = np.sort(grams[begin:begin + n])
        if n > 1:
            part = part[np.concatenate(([True], part[1:] != part[:-1]))]
        parts.append(part)
        counts[i] = len(part)
        begin += n
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), counts


def set_keys(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One key per set, whatever the order of its members."""
    return T.mix(T.row_sums(T.mix(grams).view(np.int64), counts).view(np.uint64) + counts.astype(np.uint64)).view(np.int64)


def _sketches(grams: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
    """One key per text and band; all texts must have shingles."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    rng = np.random.default_rng(7)
    out = np.zeros((len(counts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(counts), band + 1, np.uint64)
        for a, b in rng.integers(1, 1 << 31, (BAND_ROWS, 2)):
            mixed = (short ^ np.uint32(b)) * np.uint32(2 * a + 1)
            mixed ^= mixed >> np.uint32(15)
            key = T.mix(key + np.minimum.reduceat(mixed, starts))
        out[:, band] = key
    return out


def describe_sets(docs: DataFrame, size: int, threshold: float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, text_key, n_shingles, set_key, bands`` of every document; equal texts and equal sets have equal keys."""
    bands = band_count(threshold)

    def run(batches):
        for batch in batches:
            for chunk in T.chunks(batch.column(2)):
                grams, counts = shingle_sets(chunk, size)
                full = np.flatnonzero(counts)
                keys = _sketches(grams, counts[full], bands) if len(full) else np.zeros((0, bands), np.uint64)
                offsets = np.concatenate(([0], np.cumsum((counts > 0) * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *batch.slice(chunk.first, chunk.last - chunk.first).columns[:2],
                    pa.array(counts),
                    pa.array(set_keys(grams, counts)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                ], ["id", "text_key", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, text_key long, n_shingles long, set_key long, bands array<long>")


def _families(sets: DataFrame) -> DataFrame:
    """``node, component``: classes that share a band with another one."""
    keys = sets.select("set_key", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    return components(keys.join(shared, "band").select("set_key", "low"))


def _tiles(members: DataFrame, threshold: float, tile_sets: int) -> DataFrame:
    """``set_key, tiles``: the pairs of tiles in which each class is compared.

    A pair of tiles is named by family, size band and tile numbers; ``side``
    tells which of the two a class belongs to (0 for both in a tile's own pair).
    """
    width = -math.log(threshold)
    members = members.withColumn("size_band", F.floor(F.log("n_shingles") / width + 1e-9))
    cuts = members.groupBy("component", "size_band").agg(F.ceil(F.count("*") / tile_sets).alias("cuts"))
    own = members.join(cuts, ["component", "size_band"]).withColumn("cut", F.pmod(F.xxhash64("set_key"), "cuts"))
    other = cuts.select("component", F.col("size_band").alias("other_band"), F.col("cuts").alias("other_cuts"))
    near = own.withColumn("other_band", F.explode(F.array(*[F.col("size_band") + d for d in (-1, 0, 1)])))
    near = near.join(other, ["component", "other_band"]).withColumn("other_cut", F.explode(F.sequence(F.lit(0), F.col("other_cuts").cast("int") - 1)))
    mine, theirs = F.struct("size_band", F.col("cut").cast("long").alias("cut")), F.struct(F.col("other_band").alias("size_band"), F.col("other_cut").cast("long").alias("cut"))
    pair = F.xxhash64("component", F.least(mine, theirs), F.greatest(mine, theirs))
    routed = near.select("set_key", F.struct(pair.alias("pair"), (mine > theirs).cast("int").alias("side"), (mine == theirs).alias("own")).alias("tile"))
    return routed.groupBy("set_key").agg(F.collect_list("tile").alias("tiles"))


def _bitmaps(grams: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(grams), BITMAP_WORDS * 64), bool)
    for i, x in enumerate(grams):
        bits[i, (x % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def link_tiles(keys: np.ndarray, grams: list[np.ndarray], sides: np.ndarray, own: bool, percent: int) -> list[tuple[int, int]]:
    """Links that join sets of a pair of tiles: a spanning forest of all links between them.

    In a tile's own pair all sets are compared with each other, else only sets
    of different sides. Two sets are linked when 100 times their intersection
    reaches ``percent`` times their union.
    """
    sizes = np.array([len(x) for x in grams])
    bitmaps, group = _bitmaps(grams), np.arange(len(keys))
    links = []
    for i in np.argsort(-sizes, kind="stable"):
        near = group != group[i]
        near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not own:
            near &= sides != sides[i]
        near = np.flatnonzero(near)
        if not len(near):
            continue
        apart = np.bitwise_count(bitmaps[near] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        total = sizes[near] + sizes[i]
        most = (total - apart) // 2
        near = near[100 * most >= percent * (total - most)]
        if not len(near):
            continue
        joined = np.concatenate([grams[j] for j in near])
        at = np.minimum(np.searchsorted(grams[i], joined), sizes[i] - 1)
        shared = T.row_sums((grams[i][at] == joined).astype(np.int64), sizes[near])
        linked = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
        for j in linked:
            if group[j] != group[i]:
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def _fingerprints(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``set_key, grams`` of the documents that stand for a class in ``members``, and of a few others.

    The texts are read again instead of being shuffled to the classes they belong to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(members, "row_key", FILTER_BITS))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(passes(shared.value, batch.column(0).to_numpy())))
            for chunk in T.chunks(batch.column(1)):
                grams, counts = shingle_sets(chunk, size)
                ends = np.cumsum(counts)
                blobs = pa.array([grams[e - n:e].tobytes() for e, n in zip(ends, counts)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(grams, counts)), blobs], ["set_key", "grams"])

    rows = docs.select(F.xxhash64(F.col(docs.columns[0]).cast("long"), F.xxhash64(docs.columns[1])).alias("row_key"), F.col(docs.columns[1]).alias("text"))
    return rows.mapInArrow(run, "set_key long, grams binary")


def similar_sets(docs: DataFrame, described: DataFrame, size: int, percent: int, tile_sets: int = TILE_SETS) -> DataFrame:
    """``node, component`` over set keys: classes connected by links of at least ``percent``."""
    spark = docs.sparkSession
    row_key = F.min(F.xxhash64("id", "text_key")).alias("row_key")
    sets = described.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(row_key, F.any_value("bands").alias("bands"))
    sets = stage(sets, "shingle-sets")
    members = _families(sets.select("set_key", "bands")).withColumnRenamed("node", "set_key").join(sets.drop("bands"), "set_key")
    members = stage(members, "families")
    grams = _fingerprints(docs, members, size).join(_tiles(members, percent / 100, tile_sets), "set_key")
    tasks = 4 * partitions(spark)
    routed = grams.select("set_key", "grams", F.explode("tiles").alias("tile")).select("set_key", "grams", "tile.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, tile in rows.drop_duplicates(["pair", "set_key"]).groupby("pair", sort=False):
            if len(tile) > 1:
                values = [np.frombuffer(x, np.uint64) for x in tile["grams"]]
                links += link_tiles(tile["set_key"].to_numpy(), values, tile["side"].to_numpy(), bool(tile["own"].iloc[0]), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = routed.groupBy(F.pmod("pair", F.lit(tasks)).alias("task")).applyInPandas(compare, "a long, b long")
    return components(links)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", tile_sets: int = TILE_SETS) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to.

    Words are runs without ASCII white space, with A-Z in lower case; a
    document's set holds its distinct shingles of ``size`` words. Two documents
    are linked when their sets' intersection is at least ``percent`` of their
    union. Returns one row per input row: ``id``, ``text_key``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``first``, which
    marks the document that stands for its group.

    NULL, empty and blank texts have no shingles and stay alone. Repeated rows
    and rows with a NULL id are kept; a group whose ids are all NULL has a NULL
    component. Other columns are ignored.
    """
    docs = docs.select(id_column, text_column)
    described = stage(describe_sets(docs, size, percent / 100, id_column, text_column), "described")
    groups = similar_sets(docs, described, size, percent, tile_sets)
    rows = described.drop("bands").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    rows = rows.withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    name = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    lowest = rows.where("class IS NOT NULL").groupBy("class").agg(F.min(name).alias("lowest"))
    alone = F.col("class").isNull()
    return rows.join(lowest, "class", "left").select(
        "id", "text_key", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("lowest.id")).alias("component_id"),
        (alone | name.eqNullSafe(F.col("lowest"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Rows that repeat both id and text count as one document.
    """
    first = near_duplicates(docs, size, percent, id_column, text_column).where("first")
    first = stage(first.groupBy("id", "text_key").count(), "first-documents")
    same = docs[id_column].cast("long").eqNullSafe(first["id"]) & (F.xxhash64(docs[text_column]) == first["text_key"])
    once, repeated = (docs.join(first.where(f), same, "left_semi") for f in ("count = 1", "count > 1"))
    return once.unionByName(repeated.dropDuplicates([id_column, text_column])) if first.where("count > 1").take(1) else once


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets agree to 85 percent or more."""
    found = near_duplicates(read(spark, data_dir, "documents"), size=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
