"""Delivered CSV files read in several pieces, also where quoted fields hold line breaks.

Spark splits text files at line ends only, so a piece of a large file may start
inside a quoted field. A first pass counts the quotes of every piece. A prefix
scan over the pieces of a file, one row each, then tells which of them start
inside quotes. With that, every task joins the lines of its own piece to
records. Only a record that crosses the edge of a piece leaves it in parts,
which are put together by a small grouping.

Quotes in fields are doubled, and a field with a quote is quoted, so a line break
is part of a field exactly if an odd number of quotes stands before it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.sources.delivery import CORRUPT_RECORD, DELIVERED_SCHEMA
from tillroll.workspace import staged

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPTIONS = {"escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
_RECORD = "src_file string, record string, joins long, piece long, is_first boolean"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, piece, value): the lines of all CSV files under ``path``, in order within each piece of a file."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").text(path)
    return text.select(F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("piece"), "value")


def _pieces(lines: DataFrame) -> DataFrame:
    """(src_file, piece, inside, joins): whether a piece starts inside quotes, and the piece where that record starts."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    size = lines.groupBy("src_file", "piece").agg(F.sum(quotes).alias("quotes"), F.max(quotes % 2).alias("has_ends"))
    before = Window.partitionBy("src_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    placed = size.withColumn("inside", inside)
    # a piece that lies in one field from its first to its last line starts no record
    starts = F.when(~F.col("inside") | (F.col("has_ends") == 1), F.col("piece"))
    return placed.select("src_file", "piece", "inside", F.last(starts, ignorenulls=True).over(before).alias("joins"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each piece to records; ``joins`` is set on parts of a record that crosses pieces."""
    now, held, inside, joins, first = None, [], False, None, False

    def rows(texts: pa.Array, of: int | None) -> pa.RecordBatch:
        nonlocal first
        n = len(texts)
        flags = np.zeros(n, bool)
        flags[0], first = first, False
        columns = [pa.array([now[0]] * n), texts.cast(pa.string()), pa.array([of] * n, pa.int64()), pa.array([now[1]] * n, pa.int64()), pa.array(flags)]
        return pa.RecordBatch.from_arrays(columns, names=["src_file", "record", "joins", "piece", "is_first"])

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            yield rows(pa.array(["\n".join(held)]), now[1] if joins is None else joins)

    for batch in batches:
        piece, file = batch.column("piece").to_numpy(), batch.column("src_file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((piece[1:] != piece[:-1]) | (file[1:] != file[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a == b:
                continue
            own = batch.slice(a, b - a)
            key = (own.column("src_file")[0].as_py(), int(piece[a]))
            if key != now:
                yield from rest()
                inside = own.column("inside")[0].as_py()
                if inside is None:
                    raise ValueError(f"{key[0]} changed while it was read")
                now, held, first = key, [], key[1] == 0
                joins = own.column("joins")[0].as_py() if inside else None
            lines = own.column("value")
            open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            ends = np.flatnonzero(~open_after)
            if len(ends):
                starts = np.concatenate([[0], ends[:-1] + 1])
                if held or joins is not None or starts[0] != ends[0]:
                    # the first record may have begun in an earlier batch or piece
                    yield rows(pa.array(["\n".join(held + lines[: ends[0] + 1].to_pylist())]), joins)
                    held, joins, starts, ends = [], None, starts[1:], ends[1:]
            if len(ends):
                texts = lines.take(pa.array(ends))
                if (long := np.flatnonzero(starts != ends)).size:
                    joined = pa.array(["\n".join(lines[starts[k] : ends[k] + 1].to_pylist()) for k in long])
                    texts = pc.replace_with_mask(texts, pa.array(starts != ends), joined.cast(texts.type))
                yield rows(texts, None)
            done = np.flatnonzero(~open_after)
            held += lines[done[-1] + 1 if len(done) else 0 :].to_pylist()
            inside = bool(open_after[-1])
    yield from rest()


def _parsed(record: Column) -> Column:
    """A record under the declared schema; ``CORRUPT_RECORD`` keeps the text of one that does not fit."""
    text = F.when(record.endswith("\r"), F.substring(record, F.lit(1), F.length(record) - 1)).otherwise(record)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERED_SCHEMA)
    return F.when(text != "", F.from_csv(text, f"{schema}, {CORRUPT_RECORD} string", _OPTIONS))


def read_deliveries(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Delivered lines of all CSV files under ``path``, and the records that do not fit.

    Every file is UTF-8 with a header that names the eight transaction columns in
    their order; another header raises an error. Accepted lines have the eight
    columns, the date still text, and ``src_file``. Records with another number
    of fields or a cell that is not of its declared type come back as
    (src_file, record) with their original text. Types are never inferred.
    """
    lines = _lines(spark, path)
    # one row for each piece that a task reads, so the broadcast stays far below a millionth of the files
    placed = lines.join(F.broadcast(_pieces(lines)), ["src_file", "piece"], "left")
    records = placed.select("src_file", "piece", "inside", "joins", "value").mapInArrow(_records, _RECORD)
    whole = F.when(F.col("joins").isNull(), _parsed(F.col("record")))
    kept = F.when(F.col("joins").isNotNull() | F.col("is_first"), F.col("record"))
    read = staged(records.select("src_file", "joins", "piece", "is_first", whole.alias("line"), kept.alias("record")), "delivered-records")

    parts = read.where("joins is not null").groupBy("src_file", "joins")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "record")))
    joined = parts.agg(F.array_join(F.transform(in_order, lambda p: p.record), "\n").alias("record"), F.max("is_first").alias("is_first"))
    every = read.where("joins is null").select("src_file", "is_first", "line", "record").union(
        joined.select("src_file", "is_first", _parsed(F.col("record")).alias("line"), "record")
    )
    header = F.regexp_replace("record", '["\r]', "")
    wrong = every.where(F.col("is_first") & (header != ",".join(TRANSACTION_COLUMNS))).select("src_file", "record").first()
    if wrong:
        raise ValueError(f"{wrong.src_file} starts with another header: {wrong.record}")
    data = every.where(~F.col("is_first"))
    corrupt = F.col(f"line.{CORRUPT_RECORD}")
    accepted = data.where(corrupt.isNull() & F.col("line").isNotNull()).select(*(f"line.{c}" for c in TRANSACTION_COLUMNS), "src_file")
    return accepted, data.where(corrupt.isNotNull() | F.col("line").isNull()).select("src_file", F.coalesce(corrupt, "record", F.lit("")).alias("record"))
