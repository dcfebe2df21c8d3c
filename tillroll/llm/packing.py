"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents longer than a sequence are cut into pieces of its length first. Pieces
are placed from the longest to the shortest, each in the fullest sequence that
still has room and no conflict: a sequence never holds two pieces of one
duplicate cluster, nor more than ``per_source`` pieces of one source.

Sequences stand ordered by what is left in them, and each carries one bitmap of
its clusters and one of its sources. The search starts at the smallest
sufficient rest and moves on until it meets a compatible sequence, or opens a
new one. Tasks pack shares of bounded size on their own, drawn by a hash of the
document id, so a source or cluster of any size is spread over all of them.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import staged

#: Pieces that one task packs together. Each share leaves a few sequences partly filled.
SHARE_ROWS = 8192


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The sequence number of each piece; pieces come longest first."""
    lanes = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(clusters))}
    all_lanes = (1 << per_source) - 1
    by_rest: list[list[int]] = [[] for _ in range(capacity + 1)]
    rests = 0  # one bit for each rest that some sequence has
    held_sources: list[int] = []
    held_clusters: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        full, bit, found = all_lanes << lanes[source], cluster_bit[cluster], None
        left = rests >> size << size
        while left and found is None:
            rest = (left & -left).bit_length() - 1
            left &= left - 1
            for k, number in enumerate(by_rest[rest]):
                if not held_clusters[number] & bit and held_sources[number] & full != full:
                    found = by_rest[rest].pop(k)
                    if not by_rest[rest]:
                        rests ^= 1 << rest
                    break
        if found is None:
            found, rest = len(held_sources), capacity
            held_sources.append(0)
            held_clusters.append(0)
        free = ~held_sources[found] & full
        held_sources[found] |= free & -free
        held_clusters[found] |= bit
        by_rest[rest - size].append(found)
        rests |= 1 << (rest - size)
        placed.append(found)
    return placed


def pack_documents(docs: DataFrame, capacity: int = 4096, per_source: int = 4, share_rows: int = SHARE_ROWS) -> DataFrame:
    """One row per piece: bin_id, doc_id, start, n_tokens, source.

    ``docs`` has a unique ``doc_id``, ``n_tokens``, ``source`` and ``cluster``;
    other columns are ignored. ``start`` is the piece's first token in its
    document. Null sources count as one source; a null cluster conflicts only
    with the document's own pieces. A document without tokens is a piece of
    length 0. An empty table gives an empty result.
    """
    size, at = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long"), F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long")))
    cluster = F.coalesce(F.xxhash64(F.col("cluster").cast("string"), F.when(F.col("cluster").isNull(), F.col("doc_id"))), F.lit(0))
    pieces = docs.select("doc_id", size.alias("size"), F.col("source").cast("string").alias("source"), cluster.alias("cluster"))
    pieces = staged(pieces.withColumn("start", at).withColumn("n_tokens", F.least(F.lit(capacity), F.col("size") - F.col("start"))).drop("size"), "pieces")
    shares = max(1, math.ceil(pieces.count() / share_rows))

    def pack(share: pa.Table) -> pa.Table:
        share = share.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        columns = (share[c].to_pylist() for c in ("n_tokens", "source", "cluster"))
        numbers = best_fit(*columns, capacity, per_source)
        first = share["share"][0].as_py() << 32
        return share.select(["doc_id", "start", "n_tokens", "source"]).add_column(0, "bin_id", pa.array([first + n for n in numbers], pa.int64()))

    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    return dealt.groupBy("share").applyInArrow(pack, "bin_id long, doc_id long, start long, n_tokens long, source string")
