"""Which documents a classifier may learn from: all of them, or a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bit_filter import bit_table, passes


def fold(column: str = "doc_id") -> Column:
    """A fixed fifth of all documents, 0 to 4; fold 0 is held out from learning."""
    return F.crc32(F.col(column).cast("string")) % 5


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: list[int]) -> DataFrame:
    """(text, label) of all labelled documents in ``folds``; null labels are left out.

    A bit table of the labelled ids first drops nearly all other documents, so
    that only labelled texts are shuffled, however many labels there are.
    """
    known = labels.where(fold().isin(folds)).select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(known.select(F.xxhash64(F.col("doc_id").cast("long")).alias("key"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column("key").to_numpy().view(np.uint64), table.value))).select(["doc_id", "text"])

    own = docs.where(fold().isin(folds)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = own.withColumn("key", F.xxhash64("doc_id")).mapInArrow(keep, "doc_id long, text string")
    return own.join(known.hint("merge"), "doc_id").select("text", "label")


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """(text, label, fold) of at most ``rows_per_class`` labelled documents of each class outside fold 0.

    Documents are taken in the order of a hash of their doc_id; null labels are
    left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(fold() != 0)
    one, none = (known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id")).limit(rows_per_class) for x in (1, 0))
    # at most 2 * rows_per_class pairs of numbers, so a broadcast stays small and texts need no shuffle
    return docs.select("doc_id", "text").join(F.broadcast(one.union(none)), "doc_id").select("text", "label", fold().cast("int").alias("fold"))
