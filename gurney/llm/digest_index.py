"""An index of the texts seen so far, for dropping exact copies as a corpus grows.

The index is a table of live text digests, dealt over parts by digest. Each part
is a cuckoo filter: a digest has two buckets of four slots, and a slot holds a
16-bit tag of its digest beside the content it stands for. A digest whose tag is
in neither bucket is new without further ado; a tag that is there is a hit, and
only then the stored digest decides. Texts can be taken out again, which frees
their slots. When a part has no room for a digest, its filter is doubled and
filled anew from the digests stored in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm import text as T
from gurney.llm.tables import bundle, partitions, read, stage

#: Digests that a part is planned for; a task holds a part in memory, about 80 bytes a digest.
PART_DIGESTS = 1 << 18

SLOTS = 4
KEY = ["sha_a", "sha_b", "sha_c", "sha_d"]
NO_ID = -(1 << 63)

_ENTRY = "part long, bucket long, slot int, tag int, buckets long, " + ", ".join(f"{k} long" for k in KEY) + ", keep_id long, copies long"


class CuckooFilter:
    """Distinct 256-bit digests, as rows of four 64-bit words, behind a filter of their tags."""

    def __init__(self, buckets: int = 64):
        self.keys = np.zeros((0, 4), np.int64)
        self.random = np.random.default_rng(buckets)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.tags = np.zeros(buckets * SLOTS, np.uint16)
        self.held = np.full(buckets * SLOTS, -1, np.int64)

    def _tag(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 2] & 0xFFFF).astype(np.uint16) | np.uint16(1)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """A tag's second bucket, which follows from the first one and leads back to it."""
        return bucket ^ (T.mix(tag.astype(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the filter does not hold."""
        tag, home = self._tag(keys), keys[:, 1] & (self.buckets - 1)
        found = np.full(len(keys), -1, np.int64)
        for bucket in (home, self._other(home, tag)):
            for slot in range(SLOTS):
                at = bucket * SLOTS + slot
                hits = np.flatnonzero((self.tags[at] == tag) & (self.held[at] >= 0) & (found < 0))
                same = (self.keys[self.held[at[hits]]] == keys[hits]).all(1)
                found[hits[same]] = at[hits[same]]
        return found

    def add(self, keys: np.ndarray) -> np.ndarray:
        """The number of each digest among those held, after adding the ones that are new."""
        slots = self.find(keys)
        while len(missing := np.flatnonzero(slots < 0)):
            # Digests that arrive together may be equal: of those with one tag and bucket the first is added, then the others are looked up.
            code = (keys[missing, 1] & (self.buckets - 1)) << 16 | self._tag(keys[missing])
            new = keys[missing[np.unique(code, return_index=True)[1]]]
            self.keys = np.concatenate([self.keys, new])
            self._place(np.arange(len(self.keys) - len(new), len(self.keys)))
            slots = self.find(keys)
        return self.held[slots]

    def _place(self, numbers: np.ndarray) -> None:
        """Give digests a slot, moving others to their second bucket; without room, double and refill the filter."""
        bucket = self.keys[numbers, 1] & (self.buckets - 1)
        for _ in range(200):
            if not len(numbers):
                return
            _, turn = np.unique(bucket, return_index=True)
            wait = np.ones(len(numbers), bool)
            wait[turn] = False
            now, where = numbers[turn], bucket[turn]
            free = self.held[where[:, None] * SLOTS + np.arange(SLOTS)] < 0
            slot = np.where(free.any(1), free.argmax(1), self.random.integers(0, SLOTS, len(now)))
            at = where * SLOTS + slot
            moved, tag = self.held[at], self.tags[at]
            self.held[at], self.tags[at] = now, self._tag(self.keys[now])
            out = moved >= 0
            numbers = np.concatenate([numbers[wait], moved[out]])
            bucket = np.concatenate([bucket[wait], self._other(where[out], tag[out])])
        live = np.union1d(self.held[self.held >= 0], numbers)
        self._clear(self.buckets * 2)
        self._place(live)

    def remove(self, keys: np.ndarray) -> None:
        """Free the slots of digests; those not held are ignored."""
        slots = self.find(keys)
        slots = slots[slots >= 0]
        self.tags[slots], self.held[slots] = 0, -1

    @classmethod
    def stored(cls, rows: pd.DataFrame) -> "CuckooFilter":
        """The filter whose slots are the rows of a part of the index."""
        out = cls(int(rows["buckets"].iloc[0])) if len(rows) else cls()
        out.keys = rows[KEY].to_numpy(np.int64).reshape(-1, 4)
        at = rows["bucket"].to_numpy(np.int64) * SLOTS + rows["slot"].to_numpy(np.int64)
        out.held[at], out.tags[at] = np.arange(len(rows)), rows["tag"].to_numpy(np.int64)
        return out


class DigestIndex(NamedTuple):
    """``entries`` holds a row per live digest with its slot, the largest id seen and the number of copies."""

    entries: DataFrame
    parts: int


def empty_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark.createDataFrame([], _ENTRY), 0)


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 of the whole text in UTF-8 as four words; a NULL text counts as empty."""
    sha = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.sha2(F.coalesce(F.col(f"`{text_column}`"), F.lit("")), 256).alias("sha"))
    return sha.select("doc_id", *[F.conv(F.substring("sha", 16 * i + 1, 16), 16, -10).cast("long").alias(k) for i, k in enumerate(KEY)])


def sha256() -> F.Column:
    """The digest in lower-case hexadecimal."""
    return F.lower(F.concat(*[F.lpad(F.hex(k), 16, "0") for k in KEY]))


def _combined(rows: DataFrame) -> DataFrame:
    """Copies within a task as one row, so that a text with very many copies sends few rows to its part."""

    def merge(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables).group_by(KEY).aggregate([("keep_id", "max"), ("copies", "sum")])
        return merged.rename_columns([*KEY, "keep_id", "copies"])

    def run(batches):
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) > PART_DIGESTS:
                held = [merge(held)]
                if len(held[0]) > PART_DIGESTS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merge(held).to_batches()

    one = rows.select(*KEY, F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    return one.mapInArrow(run, one.schema)


def _changed(index: DigestIndex, rows: DataFrame, parts: int, change) -> DigestIndex:
    """The index after ``change(filter, keep_id, copies, arrivals)`` in every part; it returns the two new columns."""
    part = F.pmod(F.col("sha_a"), F.lit(parts)).alias("part")
    stored = index.entries
    if parts != index.parts:
        # Dealt anew, digests lose their slots and get new ones.
        stored = stored.withColumn("part", part).withColumn("buckets", F.lit(0).cast("long"))

    def run(arrivals: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        keep, copies = old["keep_id"].to_numpy(np.int64), old["copies"].to_numpy(np.int64)
        if len(old) and old["buckets"].iloc[0] == 0:
            table = CuckooFilter()
            order = table.add(old[KEY].to_numpy(np.int64))
            keep, copies = keep[np.argsort(order)], copies[np.argsort(order)]
        else:
            table = CuckooFilter.stored(old)
        keep, copies = change(table, keep, copies, arrivals)
        at = np.flatnonzero(table.held >= 0)
        number = table.held[at]
        name = arrivals["part"].iloc[0] if len(arrivals) else old["part"].iloc[0]
        columns = [at // SLOTS, at % SLOTS, table.tags[at].astype(np.int64), np.full(len(at), table.buckets), *table.keys[number].T, keep[number], copies[number]]
        out = pd.DataFrame(dict(zip(["bucket", "slot", "tag", "buckets", *KEY, "keep_id", "copies"], columns)))
        out.insert(0, "part", name)
        return out

    arriving = _combined(rows).select(part, "*").groupBy("part")
    entries = arriving.cogroup(stored.groupBy("part")).applyInPandas(run, _ENTRY)
    return DigestIndex(stage(entries, "digest-index"), parts)


def add(index: DigestIndex, rows: DataFrame) -> DigestIndex:
    """The index with the texts of ``rows`` (from :func:`digests`) added.

    The number of parts follows the number of digests; when it grows, parts
    are filled anew from the stored digests.
    """

    def change(table: CuckooFilter, keep, copies, arrivals):
        number = table.add(arrivals[KEY].to_numpy(np.int64))
        grown = len(table.keys) - len(keep)
        keep, copies = np.concatenate([keep, np.full(grown, NO_ID)]), np.concatenate([copies, np.zeros(grown, np.int64)])
        np.maximum.at(keep, number, arrivals["keep_id"].to_numpy(np.int64))
        np.add.at(copies, number, arrivals["copies"].to_numpy(np.int64))
        return keep, copies

    size = rows.count() + (index.entries.count() if index.parts else 0)
    parts = index.parts or partitions(rows.sparkSession)
    while parts * PART_DIGESTS < size:
        parts *= 2
    return _changed(index, rows, parts, change)


def remove(index: DigestIndex, rows: DataFrame) -> DigestIndex:
    """The index without the texts of ``rows``: all their copies are forgotten, and the texts count as new again."""

    def change(table: CuckooFilter, keep, copies, arrivals):
        table.remove(arrivals[KEY].to_numpy(np.int64))
        return keep, copies

    return _changed(index, rows, index.parts or partitions(rows.sparkSession), change)


def looked_up(index: DigestIndex, rows: DataFrame) -> DataFrame:
    """``rows`` with ``keep_id`` and ``copies`` of their text, NULL for texts that the index does not hold.

    Each text is one row of the index, so a text with very many copies makes a
    join that adaptive execution splits.
    """
    held = index.entries.select(*KEY, F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "copies")
    return rows.join(held, KEY, "left")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest id stays.

    NULL texts equal empty ones. Rows that repeat an id with the same text all
    stay, and so do rows without an id whose text no row with an id has. Other
    columns are kept as they are.
    """
    held = bundle(docs)
    rows = digests(held.select("document.*"), id_column, text_column)
    index = add(empty_index(docs.sparkSession), stage(rows, "digests"))
    name = F.col(f"document.`{id_column}`").cast("long")
    keyed = held.select("document", F.sha2(F.coalesce(F.col(f"document.`{text_column}`"), F.lit("")), 256).alias("sha"))
    best = index.entries.select(sha256().alias("sha"), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"))
    return keyed.join(best, "sha").where(name.eqNullSafe(F.col("keep_id"))).select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays of those with the same text."""
    rows = stage(digests(read(spark, data_dir, "documents")), "digests")
    found = looked_up(add(empty_index(spark), rows), rows)
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), sha256().alias("text_sha256"))
