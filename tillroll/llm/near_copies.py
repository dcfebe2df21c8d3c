"""Find near-copies among whole texts with MinHash bands and odd sketches.

A text's set holds its distinct runs of five words; a shorter text has its
whole word sequence as the only member, an empty one has none. Two texts are
linked if their sets' Jaccard similarity reaches ``threshold``; documents that
links connect form one component.

How it works:

1. Each text gets 144 MinHash samples. They are cut into 24 bands of six, and
   folded into an odd sketch: a bitmap in which each sample flips one bit. The
   bits that differ between two sketches estimate how many samples differ, most
   precisely for high similarities. Texts with equal sets are merged first.
2. Texts that share a band are compared by their sketches. A pair at 0.85
   shares no band with a probability near 1e-5.
3. What the sketches connect is compared again on the full sets.

Groups are never expanded into pairs. Inside a group, one text at a time is
compared with all that are not connected yet, which soon leaves none in a group
of copies. Larger groups are dealt out to several tasks, see ``linked``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components
from tillroll.llm.words import mix, text_slices
from tillroll.workspace import staged

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
SKETCH_BITS = 512
#: Estimates this far below the threshold still go to the exact check: five standard deviations of 144 samples.
SKETCH_MARGIN = 0.15
#: Members and set elements that one task holds of one group.
GROUP_ROWS, GROUP_ITEMS = 50_000, 8_000_000

_SAMPLES = BANDS * ROWS
_RANDOM = np.random.default_rng(20260102)
_FACTOR = _RANDOM.integers(0, 2**31, (_SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, (_SAMPLES, 1), dtype=np.uint32)
_SAMPLE_SALT = _RANDOM.integers(0, 2**63, _SAMPLES, dtype=np.uint64)
_BAND_SALT = _RANDOM.integers(0, 2**63, BANDS, dtype=np.uint64)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text."""
    for row, _, words in text_slices(column):
        hashes = words.hashes()
        run = hashes.copy()
        for k in range(1, SHINGLE_WORDS):
            run = run[:-1] * _MULTIPLIER + hashes[k:]
        run = mix(run)
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if b - a >= SHINGLE_WORDS:
                yield row + i, np.unique(run[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.bitwise_xor(whole, h) * _MULTIPLIER
                yield row + i, mix(np.array([whole]))
            else:
                yield row + i, np.zeros(0, dtype=np.uint64)


def _samples(items: np.ndarray) -> np.ndarray:
    low = np.full(_SAMPLES, 2**32 - 1, dtype=np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, (short[at : at + 4096] * _FACTOR + _SHIFT).min(axis=1), out=low)
    return low


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        size, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        low = np.zeros((n, _SAMPLES), np.uint64)
        with np.errstate(over="ignore"):
            for row, items in _sets(batch.column("text")):
                size[row] = len(items)
                if len(items):
                    one[row], two[row] = items.sum(), mix(items ^ _BASE_SALT).sum()
                    low[row] = _samples(items)
            value = mix(low ^ _SAMPLE_SALT)
            bands = _BAND_SALT + np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * _MULTIPLIER + value[:, k::ROWS])
        bits = np.zeros((n, SKETCH_BITS), np.uint8)
        np.add.at(bits, (np.arange(n)[:, None], (value % np.uint64(SKETCH_BITS)).astype(np.int64)), 1)
        sketch = np.packbits(bits & 1, axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size),
                pa.array(one.view(np.int64)),
                pa.array(two.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                pa.array([s.tobytes() for s in sketch], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "sum_one", "sum_two", "bands", "sketch"],
        )


_BASE_SALT = np.uint64(0xA0761D6478BD642F)
_SIGNATURE = "doc_id long, n_shingles long, sum_one long, sum_two long, bands array<long>, sketch binary"


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with np.errstate(over="ignore"):
            packed = [items.tobytes() for _, items in _sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("group"), batch.column("doc_id"), pa.array(packed, pa.binary())], names=["group", "doc_id", "item"]
        )


class SketchTest:
    """Likely similar by the bits in which two odd sketches differ."""

    def __init__(self, threshold: float, items: list[bytes]):
        self.sketches = np.frombuffer(b"".join(items), dtype=np.uint64).reshape(len(items), -1)
        differing = 2 * _SAMPLES * (1 - max(0.0, threshold - SKETCH_MARGIN))
        self.most = SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS))

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.sketches[others] ^ self.sketches[one]).sum(axis=1, dtype=np.int64) <= self.most


class SetTest:
    """Similar by the full sets, in whole numbers: 100 * common >= percent * union."""

    def __init__(self, threshold: float, items: list[bytes]):
        self.percent = round(threshold * 100)
        self.size = np.array([len(x) // 8 for x in items])
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        _, self.item = np.unique(np.frombuffer(b"".join(items), dtype=np.uint64), return_inverse=True)
        by_item = np.argsort(self.item, kind="stable")
        self.holder = np.repeat(np.arange(len(items)), self.size)[by_item]
        self.first = np.searchsorted(self.item[by_item], np.arange(self.item.max(initial=-1) + 2))

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.item[self.start[one] : self.start[one + 1]]
        count = self.first[own + 1] - self.first[own]
        at = np.repeat(self.first[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(self.holder[at], minlength=len(self.size))[others]
        return 100 * common >= self.percent * (self.size[one] + self.size[others] - common)


def _links(ids: np.ndarray, test: SketchTest | SetTest) -> Iterator[tuple[int, int]]:
    """Enough links to connect what the test connects: each text joins the tree that first reaches it."""
    left = np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = test.near(one, left)
            yield from ((ids[one], ids[x]) for x in left[near])
            reached.extend(left[near])
            left = left[~near]


def _links_of_groups(make: Callable[[list[bytes]], SketchTest | SetTest]):
    """A function for mapInArrow over rows sorted by (group, part); a group may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, items, found = None, [], [], []

        def close() -> None:
            if len(ids) > 1:
                found.extend(_links(np.array(ids), make(items)))

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("group", "part", "doc_id", "item")), strict=True)
            for group, part, doc_id, item in rows:
                if key != (group, part):
                    close()
                    key, ids, items = (group, part), [], []
                ids.append(doc_id)
                items.append(item)
            if found:
                yield _edges(found)
                found.clear()
        close()
        yield _edges(found)

    return run


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    u, v = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def linked(members: DataFrame, parts: DataFrame, make: Callable[[list[bytes]], SketchTest | SetTest]) -> DataFrame:
    """Links (u, v) that connect all members (group, doc_id, item) that the test connects within a group.

    ``parts`` (group, parts) names the groups too large for one task. Their
    members are dealt to that many parts, and each part is connected on its
    own. Then, for each such group, the members outside its largest component
    are dealt to chunks no larger than a part, and every chunk meets every part
    in a task of its own: two members within that component need no further
    link, any other pair meets in the home part of one of the two, and no task
    holds more than about two parts.
    """

    def run(rows: DataFrame) -> DataFrame:
        placed = rows.select("group", "part", "doc_id", "item").repartition("group", "part").sortWithinPartitions("group", "part")
        return placed.mapInArrow(_links_of_groups(make), "u long, v long")

    if parts.isEmpty():
        return run(members.withColumn("part", F.lit(0)))
    dealt = members.join(parts, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    first = staged(run(dealt), "links-in-parts")
    large = dealt.where("parts > 1").join(components(first).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = large.withColumn("component", F.coalesce("component", "doc_id"))
    main = large.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", "count").alias("main"))
    large = large.join(main, "group").withColumn("outside", F.col("component") != F.col("main"))
    size = F.length("item") + 1
    share = F.greatest(F.avg(F.col("outside").cast("int")), F.sum(F.when(F.col("outside"), size).otherwise(0)) / F.sum(size))
    chunks = large.groupBy("group").agg(F.ceil(F.first("parts") * share).cast("int").alias("chunks")).where("chunks > 0")
    large = large.join(chunks, "group")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    hosts = large.withColumn("chunk", every("chunks"))
    guests = large.where("outside").withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks")).cast("int"))
    guests = guests.withColumn("home", F.col("part")).withColumn("part", every("parts")).where("part != home").drop("home")
    again = hosts.unionByName(guests).withColumn("part", F.col("part") * F.col("chunks") + F.col("chunk"))
    return first.union(run(again))


def near_copies(docs: DataFrame, threshold: float = 0.85, group_rows: int = GROUP_ROWS, group_items: int = GROUP_ITEMS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text, or one without words, has no shingles and is linked with nothing.
    So is a row without doc_id, which is kept. Rows that repeat a doc_id are one
    document and get one ``component_id``: the smallest doc_id that links reach.
    ``kept`` marks that document. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signatures = staged(docs.mapInArrow(_signatures, _SIGNATURE), "signatures")
    same_set = ["sum_one", "sum_two", "n_shingles"]
    filled = signatures.where("n_shingles > 0")
    first_of_set = filled.groupBy(same_set).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = staged(filled.join(first_of_set.where("copies > 1"), same_set).where("doc_id > first").groupBy("doc_id").agg(F.min("first").alias("first")), "copies")
    unique = filled.join(copies, "doc_id", "left_anti")

    banded = unique.select("doc_id", F.explode("bands").alias("group"))
    shared = banded.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    shared = staged(banded.join(shared, "group"), "shared-bands")
    parts = shared.where(F.col("members") > group_rows).select("group", F.ceil(F.col("members") / group_rows).alias("parts")).distinct()
    members = shared.join(unique.select("doc_id", F.col("sketch").alias("item")), "doc_id").select("group", "doc_id", "item")
    likely = components(linked(members, parts, lambda items: SketchTest(threshold, items)))

    groups = likely.select("component", F.col("node").alias("doc_id")).union(likely.select("component", "component").distinct())
    groups = staged(groups.withColumnRenamed("component", "group").join(unique.select("doc_id", "n_shingles"), "doc_id"), "likely-groups")
    held = groups.groupBy("group").agg(F.greatest(F.ceil(F.sum("n_shingles") / group_items), F.ceil(F.count("*") / group_rows)).alias("parts"))
    sets = docs.join(groups, "doc_id").select("group", "doc_id", "text").mapInArrow(_full_sets, "group long, doc_id long, item binary")
    sure = components(linked(staged(sets, "sets"), held.where("parts > 1"), lambda items: SetTest(threshold, items)))

    return (
        signatures.select("doc_id", "n_shingles")
        .join(copies, "doc_id", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(sure.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
