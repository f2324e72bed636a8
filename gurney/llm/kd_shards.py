"""Sharding documents by a k-d tree over their metadata, with near-equal bytes per shard.

The tree starts with all documents and one target, the number of shards. Each
node is cut along its widest metadata dimension at the weighted median: the
point that splits its bytes in the ratio of the shards on either side. Cuts are
found by histograms that zoom in on the bin with the median until it holds next
to nothing, so the driver sees one row per node and pass, and no node is sorted.
Documents with the same metadata are ordered by a key that keeps equal texts
together but can part them, so a hot value or thousands of copies split evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.llm.tables import read, stage

BINS = 4096
#: Steps of a dimension, and bits of the tie-breaking key below them.
STEPS = 1 << 28
TIE_BITS = 32
BLOCK_ROWS = 500_000


@dataclass
class Node:
    """A region of the tree: a leaf until ``dimension`` and ``cut`` (the last key on the low side) are set."""

    number: int
    shards: int
    dimension: int = -1
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None


def _number(column: str, kind: str) -> Column:
    """A dimension as a number that follows its order; texts count by their first six bytes."""
    if kind == "string":
        head = F.rpad(F.hex(F.encode(F.substring(column, 1, 6), "UTF-8")), 12, "0")
        return F.conv(F.substring(head, 1, 12), 16, 10).cast("double")
    return F.col(column).cast("double")


def _leaf(node: Node) -> Column:
    """The number of the leaf that a row falls into."""
    if node.dimension < 0:
        return F.lit(node.number)
    return F.when(F.col(f"key{node.dimension}") <= node.cut, _leaf(node.low)).otherwise(_leaf(node.high))


def _pick(values: dict[int, object], otherwise: object = None) -> Column:
    """The value for a row's leaf."""
    pairs = [x for number, value in values.items() for x in (F.lit(number), value if isinstance(value, Column) else F.lit(value))]
    return F.element_at(F.create_map(*pairs), F.col("leaf"))


def _cuts(rows: DataFrame, nodes: list[Node], dimensions: int) -> None:
    """Set the dimension and cut of every node in ``nodes``."""
    wanted = rows.where(F.col("leaf").isin([n.number for n in nodes]))
    sides = [f(f"key{d}").alias(f"{name}{d}") for d in range(dimensions) for name, f in (("min", F.min), ("max", F.max))]
    found = {r["leaf"]: r for r in wanted.groupBy("leaf").agg(F.sum("size").alias("bytes"), *sides).collect()}
    low, high, target = {}, {}, {}
    for n in nodes:
        r = found.get(n.number)
        if r is None:
            n.dimension = 0
            continue
        n.dimension = max(range(dimensions), key=lambda d: (r[f"max{d}"] >> TIE_BITS) - (r[f"min{d}"] >> TIE_BITS))
        low[n.number], high[n.number] = r[f"min{n.dimension}"], r[f"max{n.dimension}"]
        target[n.number] = r["bytes"] * (n.shards // 2) / n.shards
    by_number, before = {n.number: n for n in nodes}, {n: 0 for n in target}
    open_nodes = set(target)
    while open_nodes:
        part = rows.where(F.col("leaf").isin(sorted(open_nodes)))
        key = F.coalesce(*[F.when(F.col("leaf").isin([n for n in open_nodes if by_number[n].dimension == d]), F.col(f"key{d}")) for d in range(dimensions)])
        begin, end = (_pick({n: x[n] for n in open_nodes}) for x in (low, high))
        width = F.expr("1L") + F.floor((end - begin) / BINS)
        part = part.select("leaf", "size", key.alias("key"), begin.alias("begin"), end.alias("end"), width.alias("width")).where("key BETWEEN begin AND end")
        bins = part.groupBy("leaf", F.expr("(key - begin) DIV width").alias("bin")).agg(F.sum("size").alias("bytes"), F.min("key").alias("first"), F.max("key").alias("last"))
        order = Window.partitionBy("leaf").orderBy("bin")
        bins = bins.withColumn("reached", F.sum("bytes").over(order)).withColumn("goal", _pick({n: float(target[n] - before[n]) for n in open_nodes}))
        middle = bins.where("reached >= goal").groupBy("leaf").agg(F.min_by(F.struct("bytes", "first", "last", "reached"), "bin").alias("x"))
        for r in middle.collect():
            n, x = r["leaf"], r["x"]
            ahead = before[n] + x["reached"] - x["bytes"]
            if x["first"] == x["last"]:
                near = ahead + x["bytes"] - target[n] <= target[n] - ahead
                by_number[n].cut = x["last"] if near else x["first"] - 1
                open_nodes.discard(n)
            low[n], high[n], before[n] = x["first"], x["last"], ahead


def kd_shards(docs: DataFrame, shards: int, dimensions: list[str], size_column: str = "size", tie: list[str] | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, a gapless number within the shard.

    Shards get near-equal sums of ``size_column``: each cut misses its target
    by at most one document, or by rows that agree in all of ``tie`` (by
    default all columns). NULL in a dimension counts as its smallest value.
    Every row gets a place, repeated rows too; an empty table stays empty.
    """
    kinds = dict(docs.dtypes)
    numbers = [_number(c, kinds[c]) for c in dimensions]
    ends = docs.agg(*[f(n).alias(f"{name}{d}") for d, n in enumerate(numbers) for name, f in (("low", F.min), ("high", F.max))], F.count("*").alias("n")).first()
    tie = tie or docs.columns
    last = F.xxhash64(F.lit(1), *tie).bitwiseAND((1 << 16) - 1)
    ties = F.shiftleft(F.xxhash64(tie[0]).bitwiseAND((1 << 16) - 1), 16) + last
    keys = []
    for d, n in enumerate(numbers):
        low, high = ends[f"low{d}"] or 0.0, ends[f"high{d}"] or 0.0
        step = F.coalesce(F.floor((n - low) / max(high - low, 1e-300) * (STEPS - 1)), F.lit(0)).cast("long")
        keys.append((F.shiftleft(step, TIE_BITS) + ties).alias(f"key{d}"))
    rows = stage(docs.select("*", *keys), "shard-keys")
    root = Node(0, shards)
    leaves, made = [root], 1
    while parents := [n for n in leaves if n.shards > 1]:
        _cuts(rows.withColumn("leaf", _leaf(root)), parents, len(dimensions))
        for n in parents:
            n.low, n.high = Node(made, n.shards // 2), Node(made + 1, n.shards - n.shards // 2)
            made += 2
        leaves = [n for n in leaves if n.shards == 1] + [x for n in parents for x in (n.low, n.high)]
    placed = rows.withColumn("leaf", _leaf(root)).withColumn("shard", _pick({n.number: i for i, n in enumerate(leaves)}))
    blocks = 1 + ends["n"] // BLOCK_ROWS
    placed = placed.withColumn("block", F.pmod(F.xxhash64(*tie), F.lit(blocks)))
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "block", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*tie))
    placed = placed.withColumn("place", place).join(F.broadcast(counts) if blocks < 1000 else counts, ["shard", "block"])
    return placed.select(*docs.columns, "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, cut by source, language and id."""
    docs = read(spark, data_dir, "documents").select(
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"))
    placed = kd_shards(docs, 40, ["source", "lang", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
