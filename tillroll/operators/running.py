"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import staged


def running_totals(rows: DataFrame, by: Sequence[str], order: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """``rows`` with ``running_<column>``: the sum of each column up to that row within its group.

    The rows are sorted across the cluster by group and order, so a large group lies
    in several pieces and no task holds it whole. Each piece adds up its own rows and
    starts from the total of the group's pieces before it. ``by`` and ``totals`` must
    not be null, and rows of a group that are equal in ``order`` come in any order.
    """
    pieces = staged(rows.repartitionByRange(*by, *order).withColumn("piece", F.spark_partition_id()), "sorted-pieces")
    sums = pieces.groupBy(*by, "piece").agg(*(F.sum(c).alias(c) for c in totals))
    before = Window.partitionBy(*by).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "piece", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in totals))
    within = Window.partitionBy(*by, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ((F.sum(c).over(within) + F.col(f"{c}_before")).alias(f"running_{c}") for c in totals)
    return pieces.join(starts, [*by, "piece"]).select(*rows.columns, *running)
