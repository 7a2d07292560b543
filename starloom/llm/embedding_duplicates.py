"""Near-duplicate embeddings by lattice hashing.

In each of several tables a random projection takes a vector to two points in eight dimensions, and
each is decoded to the E8 lattice.  A vector lies in the cell of the nearest lattice points and also probes the
neighbouring cells.  Vectors that meet in a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import binary_rows, each_block, linked, paired_blocks
from starloom.llm.vectors import matrices
from starloom.llm.words import mix
from starloom.operators.components import connected_components
from starloom.session import shared_dir

#: With these a pair of cosine 0.98 in 64 dimensions meets in a table with probability 0.6, and in none with 1e-4.
TABLES, CELL_SCALE = 10, 4.0
_BATCH = 4096


@cache
def _projection(table: int, dimensions: int) -> np.ndarray:
    """Sixteen random orthogonal directions, scaled so that cells keep their share of the sphere in any dimension."""
    random = np.random.default_rng([table, dimensions]).normal(size=(dimensions, 16))
    return np.linalg.qr(random)[0] * CELL_SCALE * np.sqrt(dimensions / 64)


def _nearest_even(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points with whole coordinates of even sum, and the squared distances."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near, ((points - near) ** 2).sum(axis=1)


def lattice_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Twice the E8 lattice point nearest to each of ``points``, and twice a neighbouring one.

    The lattice is the whole points of even sum and the same points moved by one half; the nearest of
    each half are the cell and its neighbour.
    """
    whole, far = _nearest_even(points)
    half, near = _nearest_even(points - 0.5)
    first = (far <= near)[:, None]
    return np.where(first, whole * 2, half * 2 + 1), np.where(first, half * 2 + 1, whole * 2)


def _cells(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The hashes of each vector's own and probed cells in all tables."""
    key = np.random.default_rng(8).integers(1, 1 << 62, 16, dtype=np.int64) * 2 + 1
    columns = []
    for table in range(TABLES):
        points = matrix @ _projection(table, matrix.shape[1])
        halves = [[(cell.astype(np.int64) * key[k:k + 8]).sum(axis=1) for cell in lattice_cells(points[:, k:k + 8])] for k in (0, 8)]
        columns += [mix((a + b).view(np.uint64) ^ mix(labels + np.uint64(table * 4096 + matrix.shape[1]))) for a in halves[0] for b in halves[1]]
    return np.stack(columns, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            labels = part["label_hash"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            known = ~part["label"].is_null().to_numpy(zero_copy_only=False)
            unit, cells = np.full(part.num_rows, None, dtype=object), np.full(part.num_rows, None, dtype=object)
            for rows, matrix in matrices(part["vector"]):
                length = np.linalg.norm(matrix, axis=1)
                use = (length > 0) & np.isfinite(length) & known[rows]
                rows, matrix = rows[use], matrix[use] / length[use][:, None]
                if not len(rows):
                    continue
                if matrix.shape[1] < 16:
                    matrix = np.concatenate([matrix, np.zeros((len(matrix), 16 - matrix.shape[1]))], axis=1)
                for row, vector, own in zip(rows, matrix, _cells(matrix, labels[rows]).view(np.int64)):
                    unit[row], cells[row] = vector.tobytes(), own
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["label_hash"], pa.array(unit, pa.binary()), pa.array(cells, pa.list_(pa.int64()))], names=["id", "label_hash", "unit", "cells"])


def _linked_in_cells(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join all vectors of a cell whose cosine is high enough."""
        for block in each_block(batches):
            unit = binary_rows(block["unit"], "f8")
            group = linked(len(unit), lambda some, rest: (unit[some] @ unit[rest].T >= least).any(axis=0))
            rows = np.flatnonzero(group != np.arange(len(group)))
            same = block["same"].combine_chunks()
            yield pa.RecordBatch.from_arrays([same.take(pa.array(rows)), same.take(pa.array(group[rows]))], names=["a", "b"])
    return run


def _counted_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each distinct vector of a block, how many vectors it is linked with there."""
        for block in each_block(batches):
            unit, times = binary_rows(block["unit"], "f8"), block["times"].to_numpy()
            part, home = block["part"].to_numpy(), block["home"].to_numpy()
            count = np.zeros(len(unit), dtype=np.int64)
            for k in range(0, len(unit), 512):
                own = slice(k, k + 512)
                close = (unit[own] @ unit.T >= least) & ((part[own, None] != part) | home[own, None])
                close[np.arange(len(close)), np.arange(k, k + len(close))] = False
                count[own] = close @ times
            yield pa.RecordBatch.from_arrays([block["same"].combine_chunks(), pa.array(count)], names=["same", "links"])
    return run


def embedding_groups(embeddings: DataFrame, least: float = 0.98, identity: str = "vec_id", vector: str = "embedding",
                     label: str = "label", block_rows: int = 8192) -> DataFrame:
    """One row per vector: identity, ``n_links``, ``component_id``, ``kept``.

    Vectors of one label are linked when their cosine is ``least`` or more.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest identity reachable and ``kept`` marks the vector that has it.
    Equal vectors are compared once and count as often as they occur.  Vectors that are null, zero, or hold null or non-finite components, and vectors
    without a label, are linked with nothing; so are vectors of different length.
    """
    shared_dir(embeddings.sparkSession)
    source = embeddings.select(F.col(identity).alias("id"), F.col(label).alias("label"), F.xxhash64(label, F.size(vector)).alias("label_hash"), F.col(vector).alias("vector"))
    kind = source.schema["id"].dataType.simpleString()
    hashed = (source.mapInArrow(_hashed, f"id {kind}, label_hash long, unit binary, cells array<long>")
              .withColumn("same", F.when(F.col("unit").isNotNull(), F.md5(F.concat("unit", F.col("label_hash").cast("string").cast("binary")))))
              .checkpoint())
    classes = hashed.where("same is not null").groupBy("same").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("times")).checkpoint()
    distinct = hashed.where("same is not null").select("same", "unit", "cells").dropDuplicates(["same"])

    cells = distinct.select("same", F.explode("cells").alias("cell"))
    busy = cells.groupBy("cell").count().where("count > 1").select("cell")
    met = cells.join(busy, "cell").join(distinct.select("same", "unit"), "same")
    links = paired_blocks(met, "cell", F.col("same"), block_rows).select("block", "same", "unit").mapInArrow(_linked_in_cells(least), "a string, b string")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "same")

    # Links lie within a component, so all of a vector's links are counted there.
    members = groups.join(distinct.select("same", "unit"), "same").join(classes.select("same", "times"), "same")
    counts = (paired_blocks(members, "component", F.col("same"), block_rows).select("block", "same", "unit", "times", "part", "home")
              .mapInArrow(_counted_links(least), "same string, links long").groupBy("same").agg(F.sum("links").alias("links")))
    first = groups.join(classes, "same").groupBy("component").agg(F.min("least").alias("first"))
    found = (classes.join(groups.join(first, "component").select("same", "first"), "same", "left").join(counts, "same", "left")
             .select("same", F.coalesce("first", "least").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links")).checkpoint())
    return (hashed.select("id", "same").join(found, "same", "left")
            .select(F.col("id").alias(identity), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("first", "id").alias("component_id"))
            .withColumn("kept", F.col(identity).eqNullSafe(F.col("component_id"))))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings of one label, with the one to keep."""
    return embedding_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
