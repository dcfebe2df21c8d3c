"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart; call the distance at
the threshold eps. Vectors are projected on their leading principal axes, which
never widens a distance, and sorted by the grid cell of width eps they fall in.
The sorted sequence is cut into blocks. Blocks whose cells are not neighbours
on every axis hold no link and never meet; the others are joined by halving
their intervals until an interval pair is provably distant or small enough to
compare directly.

Equal vectors are merged before the join and counted as links afterwards, and
links leave a task only as counts and as a spanning tree, never as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components, merge_links
from tillroll.llm.vectors import finite, matrix
from tillroll.workspace import staged

AXES = 3
#: The axes are fitted on this many vectors; any axes give right results, good ones skip more.
FIT_ROWS = 4096
BLOCK_ROWS, TILE_ROWS = 4096, 256
_SLACK = 1e-9


def _axes(vectors: DataFrame) -> np.ndarray:
    """Leading principal axes of a bounded sample, one per column."""
    sample = matrix(vectors.orderBy(F.xxhash64("first")).limit(FIT_ROWS).select("embedding").toArrow().column(0))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else 1
    _, axes = np.linalg.eigh(np.cov(sample.T.reshape(sample.shape[1], -1), ddof=0).reshape(sample.shape[1], -1))
    return axes[:, ::-1][:, :AXES]


def _unit(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = min(len(axes), vectors.shape[1])
    place = np.zeros((len(vectors), AXES))
    place[:, : axes.shape[1]] = vectors[:, :width] @ axes[:width]
    return vectors, place


def _near_intervals(a: np.ndarray, b: np.ndarray, eps: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Interval pairs of two sorted blocks' places that may hold links, by recursive halving."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if same and b1 <= a0:
            continue  # met as the mirrored pair
        gap = np.maximum(a[a0:a1].min(0) - b[b0:b1].max(0), b[b0:b1].min(0) - a[a0:a1].max(0)).clip(0)
        if gap @ gap > (eps + _SLACK) ** 2:
            continue
        if max(a1 - a0, b1 - b0) <= TILE_ROWS:
            yield slice(a0, a1), slice(b0, b1)
            continue
        middle_a, middle_b = (a0 + a1) // 2, (b0 + b1) // 2
        halves_a = [(a0, middle_a), (middle_a, a1)] if a1 - a0 > TILE_ROWS else [(a0, a1)]
        halves_b = [(b0, middle_b), (middle_b, b1)] if b1 - b0 > TILE_ROWS else [(b0, b1)]
        todo += [(*x, *y) for x in halves_a for y in halves_b]


def _joined(one: dict, two: dict, axes: np.ndarray, cosine: float, number: type) -> pa.RecordBatch:
    """(vector, near, links) of two blocks: how many vectors it links to, and a smaller one that it reaches."""
    same, eps = one["block"] == two["block"], math.sqrt(max(0.0, 2 - 2 * cosine))
    sides = []
    for x in (one, two):
        ids = np.frombuffer(x["ids"], np.int64)
        copies = np.frombuffer(x["copies"], np.int64)
        sides.append((ids, copies, *_unit(np.frombuffer(x["vectors"], number).reshape(len(ids), -1).astype(float), axes)))
    (ids_a, copies_a, unit_a, place_a), (ids_b, copies_b, unit_b, place_b) = sides
    shift = 0 if same else len(ids_a)
    ids = ids_a if same else np.concatenate([ids_a, ids_b])
    order = np.argsort(ids)
    rank = np.argsort(order)  # so that the smallest node is the smallest id
    low, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for a, b in _near_intervals(place_a, place_b, eps, same):
        near = unit_a[a] @ unit_b[b].T >= cosine
        if same:
            near &= np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)
        u, v = np.nonzero(near)
        if len(u):
            u, v = u + a.start, v + b.start
            links += np.bincount(u, copies_b[v], len(ids)).astype(np.int64) + np.bincount(v + shift, copies_a[u], len(ids)).astype(np.int64)
            low = merge_links(low, rank[u], rank[v + shift])
    linked = links > 0
    columns = [ids[linked], ids[order][low[rank]][linked], links[linked]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["vector", "near", "links"])


def vector_links(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored, and a repeated row counts as a vector of its own. Vectors link if
    their labels are equal and their cosine in double precision reaches
    ``cosine``. A null vec_id or label and a vector that is null, empty, zero, or
    holds null or non-finite components link with nothing and are kept, and
    vectors of different length do not link. An empty table gives an empty
    result.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    valid = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", "label", "embedding")
    merged = staged(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    if merged.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    kind = merged.schema["embedding"].dataType.simpleString()
    number = np.float32 if kind == "array<float>" else np.float64
    axes, eps = _axes(merged), math.sqrt(max(1e-6, 2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_unit(matrix(batch.column("embedding")), axes)[1] / eps).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in cells.T)], names=[*batch.schema.names, "c0", "c1", "c2"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.stack([batch.column("label").to_numpy(), batch.column("size").to_numpy()])
            changes = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                for at in range(start, stop, BLOCK_ROWS):
                    rows = batch.slice(at, min(BLOCK_ROWS, stop - at))
                    cells = np.stack([rows.column(c).to_numpy() for c in ("c0", "c1", "c2")])
                    block = {"block": rows.column("first")[0].as_py(), "label": int(key[0, at]), "size": int(key[1, at])}
                    block |= {"low": cells.min(1).tolist(), "high": cells.max(1).tolist()}
                    block |= {"ids": rows.column("first").to_numpy().tobytes(), "copies": rows.column("copies").to_numpy().tobytes()}
                    block["vectors"] = rows.column("embedding").flatten().to_numpy().astype(number).tobytes()
                    yield pa.RecordBatch.from_pylist([block], schema=block_schema)

    block_schema = pa.schema(
        [("block", pa.int64()), ("label", pa.int64()), ("size", pa.int64()), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32()))]
        + [(c, pa.binary()) for c in ("ids", "copies", "vectors")]
    )
    typed = merged.select(F.col("label").cast("long").alias("label"), F.size("embedding").cast("long").alias("size"), "first", "copies", "embedding")
    placed = typed.mapInArrow(place, f"label long, size long, first long, copies long, embedding {kind}, c0 int, c1 int, c2 int")
    order = ["label", "size", "c0", "c1", "c2", "first"]
    blocks = staged(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            cut, "block long, label long, size long, low array<int>, high array<int>, ids binary, copies binary, vectors binary"
        ),
        "vector-blocks",
    )

    box = blocks.select("block", "label", "size", "low", "high")
    left = box.withColumn("cell", F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)))
    right = box.select("label", "size", *(F.col(c).alias(f"{c}_two") for c in ("block", "low", "high")))
    right = right.withColumn("cell", F.explode(F.sequence(F.col("low_two")[0], F.col("high_two")[0])))
    close = F.lit(True)
    for k in range(1, AXES):
        close &= (F.col("low")[k] <= F.col("high_two")[k] + 1) & (F.col("low_two")[k] <= F.col("high")[k] + 1)
    meet = left.join(right, ["label", "size", "cell"]).where(close & (F.col("block") <= F.col("block_two"))).select("block", "block_two").distinct()
    load = blocks.select("block", F.struct("block", "ids", "copies", "vectors").alias("one"))
    pairs = meet.join(load, "block").join(load.select(F.col("block").alias("block_two"), F.col("one").alias("two")), "block_two")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield _joined(batch.column("one")[k].as_py(), batch.column("two")[k].as_py(), axes, cosine, number)

    links = staged(pairs.select("one", "two").mapInArrow(join, "vector long, near long, links long"), "vector-links")
    reached = components(links.select(F.col("vector").alias("u"), F.col("near").alias("v"))).withColumnRenamed("node", "first")
    counts = links.groupBy(F.col("vector").alias("first")).agg(F.sum("links").alias("links"))
    of_class = merged.join(counts, "first", "left").join(reached, "first", "left")
    own = lambda c: F.when(F.col("vec_id").isNotNull(), F.col(c))
    return (
        vectors.select("vec_id", "label", "embedding")
        .join(of_class, ["label", "embedding"], "left")
        .select(
            "vec_id",
            (F.coalesce(own("links"), F.lit(0)) + F.coalesce(own("copies"), F.lit(1)) - 1).alias("n_links"),
            F.coalesce(own("component"), own("first"), "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
