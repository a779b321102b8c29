"""Nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

Inner products are turned into distances: every vector gets one more component that
brings it to the norm of the longest, so the nearest point has the largest product.  The
triangle inequality then rules out parts of a tree.  ``relaxation`` tunes how eagerly: 1
keeps the search exact, larger factors skip parts that hold a neighbour only rarely.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.texts import prepare_workers, read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
LEAF_VECTORS = 128
RELAXATION = 1.0
# Distances are square roots of differences, so the last digits say nothing.
SLACK = 1e-6


class VantagePointTree:
    """A tree over the rows of ``vectors``, whose names are ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.radius = norms.max()
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.radius ** 2 - norms ** 2))])
        self.nodes: list[tuple] = []
        self.order = np.lexsort((ids,))
        self.split(points, 0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def split(self, points: np.ndarray, start: int, end: int) -> int:
        """Arrange the rows from ``start`` to ``end`` below a new node and return its number."""
        number = len(self.nodes)
        if end - start <= LEAF_VECTORS:
            self.nodes.append((start, end))
            return number
        rows = self.order[start:end]
        vantage = points[rows[len(rows) // 2]]
        distances = np.sqrt(((points[rows] - vantage) ** 2).sum(axis=1))
        nearest_first = np.argsort(distances, kind="stable")
        self.order[start:end] = rows[nearest_first]
        distances, middle = distances[nearest_first], len(rows) // 2
        self.nodes.append(())
        inner = self.split(points, start, start + middle)
        outer = self.split(points, start + middle, end)
        self.nodes[number] = (vantage, inner, distances[:middle][[0, -1]], outer, distances[middle:][[0, -1]])
        return number

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Names and products of the ``count`` best rows for each query, except the query's own.

        Missing answers have the product minus infinity.  Equal products go by smaller name.
        """
        norms = np.sqrt((queries ** 2).sum(axis=1))
        points = np.column_stack([queries * (self.radius / norms)[:, None], np.zeros(len(queries))])
        found_ids = np.full((len(queries), count), np.iinfo(np.int64).max)
        found = np.full((len(queries), count), -np.inf)
        home = np.zeros(len(queries), np.int64)

        def reach(active: np.ndarray) -> np.ndarray:
            """Distance of the worst answer so far."""
            worst = found[active, -1] * self.radius / norms[active]
            return np.sqrt(np.maximum(0, 2 * self.radius ** 2 - 2 * worst))

        def look(node: int, active: np.ndarray) -> None:
            start, end = self.nodes[node]
            close = queries[active] @ self.vectors[start:end].T >= found[active, -1:] - SLACK
            close &= ids[active][:, None] != self.ids[start:end]
            query, row = np.nonzero(close)
            touched = active[np.unique(query)]
            query, row = active[query], row + start
            # Summed in one fixed order, so that equal vectors have equal products.
            products = (queries[query] * self.vectors[row]).sum(axis=1)
            query = np.concatenate([query, np.repeat(touched, count)])
            names = np.concatenate([self.ids[row], found_ids[touched].ravel()])
            products = np.concatenate([products, found[touched].ravel()])
            best = np.lexsort((names, -products, query))
            firsts = np.searchsorted(query[best], touched)
            best = best[firsts[:, None] + np.arange(count)]
            found_ids[touched], found[touched] = names[best], products[best]

        def descend(node: int, active: np.ndarray) -> None:
            """Look through the one leaf that each query belongs to."""
            if not len(active):
                return
            if len(self.nodes[node]) == 2:
                home[active] = node
                look(node, active)
                return
            vantage, inner, inner_range, outer, _ = self.nodes[node]
            inside = np.sqrt(((points[active] - vantage) ** 2).sum(axis=1)) <= inner_range[1]
            descend(inner, active[inside])
            descend(outer, active[~inside])

        def visit(node: int, active: np.ndarray) -> None:
            """Look through all other leaves that may hold a better answer."""
            if len(self.nodes[node]) == 2:
                active = active[home[active] != node]
                if len(active):
                    look(node, active)
                return
            vantage, inner, inner_range, outer, outer_range = self.nodes[node]
            distances = np.sqrt(((points[active] - vantage) ** 2).sum(axis=1))
            for child, (low, high) in ((inner, inner_range), (outer, outer_range)):
                gap = np.maximum(low - distances, distances - high)
                near = gap * relaxation <= reach(active) + SLACK
                if near.any():
                    visit(child, active[near])

        everyone = np.arange(len(queries))
        descend(0, everyone)
        visit(0, everyone)
        return found_ids, found


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, relaxation: float = RELAXATION,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the product in
    double precision; ties go to the smaller id.  A vector is not its own neighbour, and
    only vectors of the same length are compared.  Null, zero and non-finite vectors and
    those without an id take no part.  Rows that repeat an id count once, by their
    smallest vector.

    Each shard of vectors becomes one tree.  Queries go to every shard in blocks, so a
    task holds one tree and one block, and only the best of each shard are compared.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
        return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))

    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantagePointTree(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
        return pd.DataFrame({"length": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    def search(trees: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        tree, ids = pickle.loads(trees["tree"][0]), rows["id"].to_numpy()
        found, products = tree.search(ids, np.stack(rows["vector"].to_numpy()), count, relaxation)
        some = products > -np.inf
        return pd.DataFrame({"query_id": np.repeat(ids, some.sum(axis=1)), "id": found[some], "score": products[some]})

    trees = (clean(vectors).withColumn("shard", part(shards)).groupBy("length", "shard")
             .applyInPandas(build, "length int, shard int, tree binary").withColumn("block", every(blocks)))
    asked = clean(queries).withColumn("block", part(blocks)).withColumn("shard", every(shards))
    keys = ["length", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
