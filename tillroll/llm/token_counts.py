"""Token counts of the documents in flat token files.

Such a file is nothing but token ids of fixed width, little-endian, one document
after the other, each closed by an end-of-document id; no index tells where
documents start. Files are cut into blocks that tasks search independently with
one vector comparison. A document may span blocks: a prefix scan over the blocks
of a file carries the last end before each block and the number of documents so
far, which completes the first count of every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: About how much of the files one task reads.
TASK_BYTES = 32 << 20


def read_range(path: str, at: int, size: int) -> bytes:
    """``size`` bytes of a file from byte ``at``, or what there is up to its end."""
    storage, name = fs.FileSystem.from_uri(quote(path, safe="/:@") if ":" in path else path)
    with storage.open_input_file(name) as file:
        return file.read_at(size, at)


def token_counts(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: path, document (from 0), start, n_tokens, closed.

    ``files`` has ``path`` and ``length``, as Spark's ``binaryFile`` source gives
    them; tasks then read their own blocks of the files, whatever their size. Small
    files may come with their ``content`` instead. ``start`` is the document's first
    token in its file; the end-of-document id is not counted. Ids after the last one
    form a document with ``closed`` false. Empty documents count 0; an empty or null
    file has none. Each row is a file of its own, so a repeated path is counted as
    often as it comes. A file whose length is no multiple of ``width`` bytes raises
    an error.
    """
    step = block_bytes - block_bytes % width
    loaded = "content" in files.columns
    length = F.length("content") if loaded else F.col("length")
    whole = F.when(length % width == 0, length).otherwise(F.raise_error(F.concat(F.lit("broken token id at the end of "), F.col("path"))).cast("int"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), whole.cast("long") - 1, F.lit(step).cast("long"))).alias("at")
    file = F.monotonically_increasing_id().alias("file")
    if loaded:
        blocks = files.where(length > 0).select(file, "path", "content").select("file", "path", "content", starts)
        blocks = blocks.select("file", "path", "at", F.substring("content", F.col("at").cast("int") + 1, F.lit(step)).alias("block"))
    else:
        tasks = math.ceil((files.agg(F.sum("length")).first()[0] or 1) / TASK_BYTES)
        blocks = files.where(length > 0).select(file, "path", "length").select("file", "path", starts).repartition(tasks, "file", "at")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, size = [], []
            for k, at in enumerate(batch.column("at").to_pylist()):
                block = batch.column("block")[k].as_buffer() if loaded else read_range(batch.column("path")[k].as_py(), at, step)
                ids = np.frombuffer(block, dtype=f"<u{width}")
                ends.append(np.flatnonzero(ids == separator) + at // width)
                size.append(at // width + len(ids))
            columns = [batch.column("file"), batch.column("path"), pa.array(size, pa.int64()), pa.array(ends, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "path", "stop", "ends"])

    found = blocks.mapInArrow(search, "file long, path string, stop long, ends array<long>")
    before = Window.partitionBy("file").orderBy("stop").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.last(F.when(F.size("ends") > 0, F.element_at("ends", -1)), ignorenulls=True).over(before)
    follows = F.lead("stop").over(Window.partitionBy("file").orderBy("stop"))
    scanned = found.select(
        "path",
        "ends",
        (F.coalesce(last_end, F.lit(-1)) + 1).alias("start"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.when(follows.isNull(), F.col("stop")).alias("stop"),
    )
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    spans = F.arrays_zip(starts.alias("start"), F.concat("ends", F.array("stop")).alias("stop"))
    each = scanned.select("path", "documents", F.size("ends").alias("closed"), F.posexplode(spans).alias("k", "span"))
    each = each.where((F.col("k") < F.col("closed")) | (F.col("span.stop") > F.col("span.start")))
    return each.select(
        "path",
        (F.col("documents") + F.col("k")).alias("document"),
        F.col("span.start").alias("start"),
        (F.col("span.stop") - F.col("span.start")).alias("n_tokens"),
        (F.col("k") < F.col("closed")).alias("closed"),
    )
