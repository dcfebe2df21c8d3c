"""Exact top-k search by inner product, with columnar branch and bound.

Components are scaled to whole numbers, so scores are exact. A task holds some
candidates with one row per dimension (vertical layout), those that vary most
first. For each query it adds up scores one block of dimensions at a time.
What the remaining dimensions can still add or take away is at most the product
of both vectors' remaining lengths; candidates that cannot reach the k-th best
any more are dropped before the next block is read.

Queries and candidates meet in blocks of bounded size, each with the best k of
its candidates as its only output.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import finite, matrix

SCALE = 256
BLOCK_DIMENSIONS = 8
CANDIDATES, QUERIES = 16_384, 2_048
#: Scores beyond the range of a long are given as its end; components this large always lead there.
LARGEST, LARGEST_SCORE = 2.0**200, 2**63 - 1


def exact_scores(columns: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors (one per column) with ``query``, without rounding."""
    if np.abs(columns).max(initial=0) * np.abs(query).sum() < 2.0**62:
        return columns.astype(np.int64).T @ query.astype(np.int64)
    factors = [int(x) for x in query]
    scores = (sum(int(x) * y for x, y in zip(row, factors, strict=True)) for row in columns.T)
    return np.array([max(-LARGEST_SCORE, min(LARGEST_SCORE, x)) for x in scores], np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    """[query ids, ids, scores] of each query's ``k`` best rows other than itself; ties go to smaller ids."""
    order = np.argsort(-rows.var(axis=0), kind="stable")
    columns, queries = np.ascontiguousarray(rows.T[order]), queries[:, order]
    cuts = range(0, len(order), BLOCK_DIMENSIONS)
    rest = [np.sqrt((columns[at + BLOCK_DIMENSIONS :] ** 2).sum(axis=0)) for at in cuts]
    rounding = 1e-9 * np.sqrt((columns**2).sum(axis=0))
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive))
        for at, length in zip(cuts, rest, strict=True):
            part = slice(at, at + BLOCK_DIMENSIONS)
            score += query[part] @ (columns[part] if len(alive) == len(ids) else columns[part, alive])
            if len(alive) > k:
                reach = math.sqrt((query[part.stop :] ** 2).sum()) * length[alive] + np.linalg.norm(query) * rounding[alive] + 1e-3
                least = np.partition(score - reach, -k)[-k]
                # Scores beyond the range of a long are all equal.
                keep = score + reach >= (min(least, 0.999 * LARGEST_SCORE) if least > -0.999 * LARGEST_SCORE else -math.inf)
                alive, score = alive[keep], score[keep]
        exact = exact_scores(columns[:, alive], query)
        top = np.lexsort((ids[alive], -exact))[:k]
        found.append((np.full(len(top), query_id), ids[alive][top], exact[top]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Rows of
    ``vectors`` that repeat a vec_id are matches of their own; of ``queries``
    that repeat one, any single row is asked. Rows without vec_id take no part.
    Returns query_id, rank (from 1), vec_id and score: the inner product of
    floor(256 * x) over all components x. A query never matches its own vec_id.
    Equal scores rank by vec_id. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as filled up with zeros. Scores
    that do not fit a long are given as the nearest long. Fewer than ``k`` candidates are all returned.
    """
    usable = finite("embedding") & F.col("vec_id").isNotNull()
    vectors = vectors.where(usable).select("vec_id", "embedding")
    queries = queries.where(usable).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    parts = max(1, math.ceil(vectors.count() / candidates))
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.withColumn("part", share(parts)).withColumn("block", every(blocks))
    right = queries.withColumn("block", share(blocks)).withColumn("part", every(parts))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        rows, wanted = matrix(own["embedding"]), matrix(asked["embedding"])
        width = max(rows.shape[1], wanted.shape[1])
        rows, wanted = (np.floor(np.pad(x, ((0, 0), (0, width - x.shape[1]))).clip(-LARGEST, LARGEST) * SCALE) for x in (rows, wanted))
        best = best_of_block(asked["vec_id"].to_numpy(), wanted, own["vec_id"].to_numpy(), rows, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
