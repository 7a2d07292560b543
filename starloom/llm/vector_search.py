"""Exact top-k search by inner product with M-trees.

An extra coordinate gives all indexed vectors one length; the nearest vector is then the one with the highest inner product,
and a metric index applies.  Its pages hold routing vectors with covering radii and distances to their parents.
A search opens pages best first and uses the stored distances to pass over entries without computing theirs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import matrices
from starloom.session import shared_dir

_MARGIN = 1e-6  # for rounding in distances; scores themselves are exact


@dataclass
class Page:
    """Entries with their distance to the page's own routing vector; a leaf has no children."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list[Page] | None


class MetricTree:
    """An M-tree over the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, page_size: int = 256):
        self.ids, self.vectors, self.page_size = ids, vectors, page_size
        self.longest = longest  # squared length that the extra coordinate fills up to
        self.extra = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        self.random = np.random.default_rng(2)
        self.root = self._page(np.arange(len(ids)), None)

    def _distance(self, one: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - self.vectors[one]) ** 2).sum(axis=1) + (self.extra[rows] - self.extra[one]) ** 2)

    def _page(self, rows: np.ndarray, parent: int | None) -> Page:
        """Bulk loading: rows go to the nearest of some routing rows, each of which heads a page below."""
        to_parent = lambda x: self._distance(parent, x) if parent is not None else np.zeros(len(x))
        if len(rows) <= self.page_size:
            return Page(rows, to_parent(rows), np.zeros(len(rows)), None)
        heads = self.random.choice(rows, min(self.page_size, -(-2 * len(rows) // self.page_size)), replace=False)
        distance = np.stack([self._distance(head, rows) for head in heads])
        nearest = distance.argmin(axis=0)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # many equal vectors: any even split will do
            nearest = np.arange(len(rows)) % len(heads)
        used = np.unique(nearest)
        radii = np.array([distance[k, nearest == k].max() for k in used])
        return Page(heads[used], to_parent(heads[used]), radii, [self._page(rows[nearest == k], heads[k]) for k in used])

    def search(self, query: np.ndarray, own: int | None, k: int) -> list[tuple[float, int]]:
        """The k highest (score, id), ties to the smaller id; rows with the id ``own`` are left out."""
        size = float(query @ query)
        best_scores, best_ids = np.zeros(0), np.zeros(0, dtype=self.ids.dtype)
        reach = np.inf  # distance of the k-th best so far
        waiting: list[tuple[float, int, Page, float | None]] = [(0.0, 0, self.root, None)]
        opened = 1
        while waiting and waiting[0][0] <= reach:
            _, _, page, from_query = heapq.heappop(waiting)
            rows, radii = page.rows, page.radii
            chosen = np.arange(len(rows))
            if from_query is not None:  # triangle inequality on stored distances
                chosen = np.flatnonzero(np.abs(from_query - page.to_parent) - radii <= reach)
                rows, radii = rows[chosen], radii[chosen]
            scores = self.vectors[rows] @ query
            if page.children is None:
                allowed = self.ids[rows] != own if own is not None else np.ones(len(rows), dtype=bool)
                if len(best_scores) == k:
                    allowed &= scores >= best_scores[-1]
                scores, ids = np.concatenate([best_scores, scores[allowed]]), np.concatenate([best_ids, self.ids[rows[allowed]]])
                order = np.lexsort((ids, -scores))[:k]
                best_scores, best_ids = scores[order], ids[order]
                if len(order) == k:
                    reach = np.sqrt(max(size + self.longest - 2 * best_scores[-1], 0)) + _MARGIN
                continue
            distance = np.sqrt(np.maximum(size + self.longest - 2 * scores, 0))
            for entry, far, bound in zip(chosen, distance, np.maximum(distance - radii - _MARGIN, 0)):
                if bound <= reach:
                    heapq.heappush(waiting, (float(bound), opened, page.children[entry], float(far)))
                    opened += 1
        return list(zip(best_scores, best_ids))


#: Below this squared length, products of two vectors fit into 64 bits.
_LARGEST = 2.0**62


def _whole_numbers(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch["vector"]):
                whole = np.floor(matrix * scale)
                fits = (whole**2).sum(axis=1) < _LARGEST
                rows, whole = rows[fits], whole[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), pa.array(np.full(len(rows), matrix.shape[1])), pa.array((whole**2).sum(axis=1)),
                     pa.array([v.tobytes() for v in whole], pa.binary())], names=["id", "dimensions", "squared", "whole"])
    return run


def _searched(k: int, longest: float):
    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(queries):
            table = lambda part: np.frombuffer(b"".join(part["whole"]), dtype=np.float64).reshape(len(part), -1)
            tree = MetricTree(index["id"].to_numpy(), table(index), longest)
            for own, query in zip(queries["id"], table(queries)):
                found += [(own, one, int(score)) for score, one in tree.search(query, own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def top_matches(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, identity: str = "vec_id",
                vector: str = "embedding", tree_rows: int = 16384, query_rows: int = 16384) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k highest inner products over all of ``embeddings``.

    Components x count as floor(scale * x).  Ties go to the smaller id.  A query's own id is never a match.  Vectors that are null or hold
    null or non-finite components take no part, nor do those too long for scores in 64 bits, or rows with a null id; only vectors of the query's length are compared.
    The rows are dealt to trees of about ``tree_rows``, and each block of ``query_rows`` queries searches every tree.
    """
    shared_dir(embeddings.sparkSession)
    form = lambda rows: (rows.select(F.col(identity).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
                         .mapInArrow(_whole_numbers(scale), "id long, dimensions long, squared double, whole binary").checkpoint())
    index, asked = form(embeddings), form(queries)
    rows, longest = index.agg(F.count(F.lit(1)), F.max("squared")).first()
    trees, blocks = max(1, -(-rows // tree_rows)), max(1, -(-asked.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = index.withColumn("tree", F.pmod(F.xxhash64("id", "whole"), F.lit(trees)).cast("int")).withColumn("asked", every(blocks))
    asked = asked.withColumn("asked", F.pmod(F.xxhash64("id", "whole"), F.lit(blocks)).cast("int")).withColumn("tree", every(trees))
    keys = ["dimensions", "tree", "asked"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_searched(k, longest or 0.0), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(embeddings, embeddings.where("vec_id % 50 = 0"))
