"""Approximate nearest neighbours by inner product, over randomly rotated one-bit codes.

A task holds a block of candidates. Each is taken relative to the block's centre
and turned by a random rotation; its code keeps one bit per rotated component,
the sign. Two numbers per candidate, its distance from the centre and how well
the code points its way, turn what the signs give into an estimate of its inner
product with a query. The rotation makes the code's error a random direction, so the
estimate also has a bound on its error. Only candidates whose upper bound
reaches the exact products of the ``k`` best estimates are compared exactly.

Queries and candidates meet in blocks of bounded size. The best ``k`` of a block
are all that leaves a task, however many candidates the bounds cannot tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import finite, matrix

#: Codes have at least this many bits: shorter vectors are filled up with zeros before the rotation.
CODE_BITS = 256
#: Standard deviations of the estimate that its bound allows for.
DEVIATIONS = 3.0
CANDIDATES, QUERIES = 8_192, 8_192
#: So many queries are estimated at once.
TOGETHER = 128


def _rotation(width: int, bits: int) -> np.ndarray:
    """The first ``width`` rows of a random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(20260301).normal(size=(bits, bits)))[0][:width]


class Codes:
    """One-bit codes of a block of vectors, with their correction numbers."""

    def __init__(self, rows: np.ndarray):
        size = max(CODE_BITS, -(-rows.shape[1] // 8) * 8)
        self.centre, self.rotation = rows.mean(axis=0), _rotation(rows.shape[1], size)
        rest = rows - self.centre
        length = np.linalg.norm(rest, axis=1)
        turned = rest @ self.rotation / np.where(length > 0, length, 1)[:, None]
        self.bits = np.packbits(turned > 0, axis=1)
        # the cosine between a code and what it stands for; a vector at the centre needs no code
        cosine = np.where(length > 0, np.abs(turned).sum(axis=1) / math.sqrt(size), 1)
        self.scale = length / cosine / math.sqrt(size)
        self.error = length * np.sqrt(np.maximum(1 - cosine**2, 0)) / cosine / math.sqrt(size - 1)
        self.to_centre = rows @ self.centre

    def estimate(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the estimated inner product with each vector, and the bound on its error."""
        for at in range(0, len(queries), TOGETHER):
            rest = queries[at : at + TOGETHER] - self.centre
            signs = np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1
            inner = (rest @ self.rotation).astype(np.float32) @ signs.T
            for own, length, base in zip(inner, np.linalg.norm(rest, axis=1), rest @ self.centre, strict=True):
                yield own * self.scale + self.to_centre + base, DEVIATIONS * length * self.error + 1e-5 * length * self.scale


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    """[query ids, ids, inner products] of each query's ``k`` nearest rows other than itself; ties go to smaller ids."""
    found = []
    for query_id, query, (about, error) in zip(query_ids, queries, Codes(rows).estimate(queries), strict=True):
        other = ids != query_id
        about[~other] = -np.inf
        floor = -np.inf
        if other.sum() > k:
            # k exact products are a floor that the k nearest reach
            floor = (rows[np.argpartition(about, -k)[-k:]] @ query).min() - 1e-9
        near = np.flatnonzero((about + error >= floor) & other)
        exact = np.einsum("ij,j->i", rows[near], query)
        top = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(top), query_id), ids[near][top], exact[top]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, nearly always all of them.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the exact inner product in double
    precision; equal scores rank by vec_id. A query never matches its own
    vec_id. Rows of ``vectors`` that repeat a vec_id are matches of their own;
    of ``queries`` that repeat one, any single row is asked. Rows without vec_id
    and vectors that are null, empty, zero, or hold null or non-finite
    components take no part; a shorter vector counts as filled up with zeros.
    Fewer than ``k`` candidates are all returned, an empty table gives none.
    """
    usable = F.coalesce(finite("embedding") & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    vectors = vectors.where(usable).select("vec_id", "embedding")
    queries = queries.where(usable).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    parts = max(1, math.ceil(vectors.count() / candidates))
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.withColumn("part", share(parts)).withColumn("block", every(blocks))
    right = queries.withColumn("block", share(blocks)).withColumn("part", every(parts))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        columns = ("query_id", "vec_id", "score")
        if not own.num_rows or not asked.num_rows:
            return pa.table({c: pa.array([], pa.float64() if c == "score" else pa.int64()) for c in columns})
        rows, wanted = matrix(own["embedding"]), matrix(asked["embedding"])
        width = max(rows.shape[1], wanted.shape[1])
        rows, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, wanted))
        best = nearest_in_block(asked["vec_id"].to_numpy(), wanted, own["vec_id"].to_numpy(), rows, k)
        return pa.table(dict(zip(columns, best, strict=True)))

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
