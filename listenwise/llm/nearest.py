"""Finds the nearest vectors of many queries through a small projected index.

Method: vectors are projected onto a few random directions at right angles, which keeps distances up to a
known chi-square error at most. A kd-tree indexes the projections. A query takes its projected neighbours
in order of distance, verifies each on the full vectors, and stops once a chi-square test says that
what is left is nearer than the neighbours found only with a small probability.

Rows are spread over blocks of a bounded size, each with a tree of its own. Every block answers every
chunk of queries, also of a bounded size, and the blocks' best answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.session import materialize

PROJECTIONS = 24
LEAF_ROWS = 256
# A true neighbour may stay unseen with this probability at most.
MISS = 0.05
ROWS_PER_BLOCK = 20_000
QUERIES_PER_CHUNK = 20_000


def chi_square_limit(miss: float, degrees: int = PROJECTIONS) -> float:
    """The value that a chi-square variable of an even number of degrees exceeds with probability ``miss``."""
    half = degrees // 2
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(half))
        low, high = (x, high) if above > miss else (low, x)
    return high


def random_directions(width: int, seed: int) -> np.ndarray:
    """Random directions at right angles, so that none repeats what another shows.

    Squared distances along them are about ``PROJECTIONS`` times the real ones, and exactly that for vectors
    with no more components than there are directions.
    """
    gaussian = np.random.default_rng(seed).normal(size=(width, min(width, PROJECTIONS)))
    return np.linalg.qr(gaussian)[0] * math.sqrt(max(width, PROJECTIONS))


class ProjectedIndex:
    """A kd-tree over the random projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.directions = random_directions(vectors.shape[1], seed)
        self.points = vectors @ self.directions
        self.leaves: list[np.ndarray] = []
        self._split(np.arange(len(ids)))
        self.low = np.array([self.points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([self.points[rows].max(axis=0) for rows in self.leaves])

    def _split(self, rows: np.ndarray) -> None:
        """Halves the rows at the median of their widest direction until they fit into a leaf."""
        waiting = [rows]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            points = self.points[rows]
            order = np.argpartition(points[:, np.ptp(points, axis=0).argmax()], len(rows) // 2)
            waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]

    def nearest(self, query_id: int, query: np.ndarray, k: int, limit: float) -> list[tuple[int, float]]:
        """The ``k`` nearest (id, distance) other than the query itself, ties to the smaller id.

        Leaves are taken by the least distance of their box in the projected space. By the test, a vector
        as near as the k-th best so far has a projected distance below ``limit`` times it, squared. Equal
        vectors can differ in the last bits of their projections, which ``slack`` allows for.
        """
        point = query @ self.directions
        slack = (4 * len(query) * np.finfo("float64").eps) ** 2 * (query**2).sum() * (self.directions**2).sum()
        gaps = np.maximum(0, np.maximum(self.low - point, point - self.high))
        bounds = (gaps**2).sum(axis=1)
        ids, distances = np.empty(0, dtype="int64"), np.empty(0)
        order = bounds.argsort(kind="stable")
        for leaf in order:
            if len(ids) == k and bounds[leaf] > limit * distances[-1] ** 2 + slack:
                break
            rows = self.leaves[leaf]
            rows = rows[self.ids[rows] != query_id]
            if len(ids) == k:
                near = ((self.points[rows] - point) ** 2).sum(axis=1) <= limit * distances[-1] ** 2 + slack
                rows = rows[near]
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            ids, distances = np.append(ids, self.ids[rows]), np.append(distances, found)
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
        return list(zip(ids.tolist(), distances.tolist()))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) with double components; drops null ids and vectors that are null, empty, all zero,
    or hold a null or non-finite component."""
    vector = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda v: v != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def nearest_vectors(rows: DataFrame, k: int = 10, query_every: int = 100, miss: float = MISS) -> DataFrame:
    """For each row whose vec_id is divisible by ``query_every``, its ``k`` nearest other rows.

    Returns (query_id, rank, vec_id, score): score is the Euclidean distance in double precision, rank
    counts from 1, ties go to the smaller vec_id. Rows of ``rows`` (vec_id, embedding) that
    ``usable_vectors`` drops take no part. Repeated rows count once, and vectors are only compared
    with vectors of the same length. A query without candidates has no row.
    """
    vectors = materialize(usable_vectors(rows).dropDuplicates(["vec_id", "vector"]), "vectors")
    total = vectors.count()
    blocks = max(1, math.ceil(total / ROWS_PER_BLOCK))
    limit = chi_square_limit(miss)
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    chunks = max(1, math.ceil(total / query_every / QUERIES_PER_CHUNK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = vectors.select(part(blocks).alias("block"), every(chunks).alias("chunk"), F.size("vector").alias("width"), "vec_id", "vector")
    asked = queries.select(every(blocks).alias("block"), part(chunks).alias("chunk"), F.size("vector").alias("width"), "vec_id", "vector")

    def search(rows: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows):
            index = ProjectedIndex(rows["vec_id"].to_numpy(), np.vstack(rows["vector"].to_list()))
            found = [
                (query_id, vec_id, distance)
                for query_id, query in zip(batch["vec_id"], batch["vector"])
                for vec_id, distance in index.nearest(query_id, np.asarray(query), k, limit)
            ]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ("block", "chunk", "width")
    answers = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    # At most k answers per block and query meet here.
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return answers.groupBy("query_id").agg(best.alias("best")).select(
        "query_id", F.posexplode("best").alias("rank", "b")
    ).select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score")
