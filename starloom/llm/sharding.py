"""Shards of near equal bytes whose documents share metadata, by k-d tree partitioning.

Every metadata column becomes a dimension from 0 to 1: a value's place is the share of all bytes that sorts
before it.  The tree splits each node at the weighted median of its widest dimension.  Medians are found from sums over
equal intervals, in narrower and narrower intervals, so no node's rows are ever gathered.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.joins import sent_if_small
from starloom.session import shared_dir

#: A document's position in a dimension is one number: the value's place, then the text's hash, then the document's.
_PLACE, _TEXT, _ROW = 20, 21, 21
_BINS = 16  # bits of the intervals that one pass tells apart
_SLOT_PARTS = 64


@dataclass
class _Node:
    number: int
    shards: int
    bytes: int = 0
    dimension: int = 0
    low: int = 0
    high: int = 0
    before: int = 0
    cut: int | None = None

    @property
    def shift(self) -> int:
        bits = (self.high - self.low).bit_length()
        return max(0, bits - _BINS, _ROW if bits > _ROW else 0)


def _places(rows: DataFrame, names: list[str]) -> DataFrame:
    """Each dimension's value replaced by its place; null comes first."""
    for name in names:
        values = rows.groupBy(F.col(name).alias("_value")).agg(F.sum("size").alias("_bytes"))
        before = F.sum("_bytes").over(Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, -1))
        share = F.coalesce(before, F.lit(0)) / F.sum("_bytes").over(Window.partitionBy())
        placed = values.select("_value", F.least(F.floor(share * (1 << _PLACE)), F.lit((1 << _PLACE) - 1)).alias("_place")).checkpoint()
        rows = rows.join(sent_if_small(placed), F.col(name).eqNullSafe(F.col("_value"))).drop(name, "_value").withColumnRenamed("_place", name)
    return rows


def _position(names: list[str], dimension: Column) -> Column:
    place = F.element_at(F.array(*names), (dimension + 1).cast("int"))
    return F.shiftleft(place.cast("long"), _TEXT + _ROW).bitwiseOR(F.col("tie"))


def _split(spark: SparkSession, rows: DataFrame, nodes: list[_Node], names: list[str], shard_bytes: float) -> DataFrame:
    """Find the cut of every node that holds several shards, and move its rows to the two halves."""
    spread = {r["node"]: r for r in rows.groupBy("node").agg(
        F.sum("size").alias("bytes"), *(f(n).alias(f"{k}_{n}") for n in names for k, f in (("low", F.min), ("high", F.max)))).collect()}
    for node in nodes:
        if (r := spread.get(node.number)) is None:
            node.cut = 0
            continue
        node.bytes = r["bytes"]
        node.dimension = max(range(len(names)), key=lambda d: r[f"high_{names[d]}"] - r[f"low_{names[d]}"])
        node.low = r[f"low_{names[node.dimension]}"] << (_TEXT + _ROW)
        node.high = ((r[f"high_{names[node.dimension]}"] + 1) << (_TEXT + _ROW)) - 1
    while waiting := [n for n in nodes if n.cut is None]:
        # One row per node that is being split: fewer than there are shards.
        asked = F.broadcast(spark.createDataFrame(
            [(n.number, n.dimension, n.low, n.high, n.shift, n.before, n.bytes * (n.shards // 2) / n.shards) for n in waiting],
            "node long, dimension int, low long, high long, shift int, before long, wanted double"))
        placed = rows.join(asked, "node").withColumn("position", _position(names, F.col("dimension"))).where("position between low and high")
        bins = (placed.groupBy("node", "before", "wanted", F.expr("shiftright(position, shift)").alias("bin")).agg(F.sum("size").alias("bytes")))
        running = F.col("before") + F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        found = (bins.withColumn("up_to", running).where("up_to >= wanted").groupBy("node", "wanted")
                 .agg(F.min(F.struct("bin", "up_to", "bytes")).alias("at")).collect())
        at = {r["node"]: r for r in found}
        for node in waiting:
            r = at[node.number]
            below, up_to, start = r["at"]["up_to"] - r["at"]["bytes"], r["at"]["up_to"], r["at"]["bin"] << node.shift
            # Equal texts part only where they weigh too much.
            if node.shift == 0 or r["at"]["bytes"] <= shard_bytes * (0.02 if node.shift == _ROW else 0.002):
                node.cut = start if r["wanted"] - below <= up_to - r["wanted"] else start + (1 << node.shift)
            else:
                node.low, node.high, node.before = max(node.low, start), min(node.high, start + (1 << node.shift) - 1), below
    cuts = F.broadcast(spark.createDataFrame([(n.number, n.dimension, n.cut) for n in nodes], "node long, dimension int, cut long"))
    right = (_position(names, F.col("dimension")) >= F.col("cut")).cast("long")
    return (rows.join(cuts, "node", "left")
            .withColumn("node", F.when(F.col("cut").isNull(), F.col("node")).otherwise(F.col("node") * 2 + right))
            .drop("dimension", "cut").checkpoint())


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, identity: str = "doc_id",
                    text: str = "text", dimensions: tuple[str, ...] = ("lang", "source"), overhead: int = 16) -> DataFrame:
    """One row per document: identity, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes (null: 0) plus ``overhead``.  There are ``shards`` shards, numbered from 0, or as many as
    ``target_bytes`` asks for, of near equal bytes.  The named columns are the dimensions.  Documents of equal text count with the
    smallest metadata among them and stay together, unless they make up over a fiftieth of a shard.  Nulls sort first; ``slot`` counts
    a shard's documents from 0 without gaps.  Rows that are equal throughout may lie in the same shard only.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    content = F.coalesce(F.col(text), F.lit(""))
    names = [f"d{k}" for k in range(len(dimensions))]
    same = F.xxhash64(content)
    rows = docs.select(F.col(identity).alias("id"), (F.octet_length(content) + overhead).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"), same.alias("same"),
                       *(F.col(c).alias(n) for c, n in zip(dimensions, names))).checkpoint()
    shared = (rows.groupBy(F.col("same").alias("s")).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*names)).alias("least"))
              .where("n > 1").checkpoint())
    tie = F.shiftleft(F.col("same").bitwiseAND((1 << _TEXT) - 1), _ROW).bitwiseOR(F.xxhash64("id", F.lit(7), "same").bitwiseAND((1 << _ROW) - 1))
    rows = (rows.join(sent_if_small(shared), F.expr("same = s"), "left")
            .select("id", "size", "text_crc32", tie.alias("tie"),
                    *(F.when(F.col("n") > 1, F.col(f"least.{n}")).otherwise(F.col(n)).alias(n) for n in names))
            .checkpoint())
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    rows = _places(rows, names).withColumn("node", F.lit(1).cast("long")).checkpoint()
    nodes, leaves = [_Node(1, shards)], []
    while nodes:
        leaves += [n.number for n in nodes if n.shards == 1]
        nodes = [n for n in nodes if n.shards > 1]
        if nodes:
            rows = _split(spark, rows, nodes, names, total / shards)
            nodes = [half for n in nodes for half in (_Node(2 * n.number, n.shards // 2), _Node(2 * n.number + 1, n.shards - n.shards // 2))]
    order = sorted(leaves, key=lambda n: (n / (1 << n.bit_length()), n))  # neighbours in the tree are neighbours in number
    numbered = F.broadcast(spark.createDataFrame([(n, k) for k, n in enumerate(order)], "node long, shard int"))
    placed = rows.join(numbered, "node").withColumn("part", F.pmod(F.xxhash64("tie", "id"), F.lit(_SLOT_PARTS)))
    counts = placed.groupBy("shard", "part").count()
    starts = counts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("start")).checkpoint()
    slot = F.col("start") + F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "id")) - 1
    return (placed.join(sent_if_small(starts), ["shard", "part"])
            .select(F.col("id").alias(identity), "size", "text_crc32", "shard", slot.cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return shard_documents(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
