"""How much the values of each delivered file differ from the store's previous file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_number
from tillroll.operators.running import running_totals
from tillroll.workspace import staged

MEASURES = ("Quantity", "UnitPrice")


def delivery_drift(raw: DataFrame) -> DataFrame:
    """Per file and measure: previous_file, both shares of missing values and the distance.

    Files of one folder belong to one store and follow each other by name. The
    distance is the largest gap between the two files' cumulative shares of values
    (Kolmogorov-Smirnov): 0 for equal distributions, 1 for ranges that do not meet,
    null if either file has no value. Lines are reduced to one row per file and
    distinct value first, and only those are sorted.
    """
    measures = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in MEASURES)))
    lines = raw.select("src_file", measures.alias("measure")).select("src_file", "measure.*")
    lines = lines.withColumn("value", F.when(is_number("value"), F.col("value")))
    counts = staged(lines.groupBy("src_file", "column_name", "value").agg(F.count("*").alias("n")), "value-counts")

    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    files = counts.groupBy("src_file", "column_name").agg((F.sum("n") - missing).alias("present"), (missing / F.sum("n")).alias("missing_share"))
    name = F.length(F.substring_index("src_file", "/", -1))
    files = files.withColumn("store", F.substring("src_file", F.lit(1), F.length("src_file") - name))
    by_name = Window.partitionBy("store", "column_name").orderBy("src_file")
    before = F.lag(F.struct("src_file", "present", "missing_share")).over(by_name)
    files = files.withColumn("previous", before).withColumn("next_file", F.lead("src_file").over(by_name))

    # Each count serves twice: for its own file, and for the one that follows.
    zero = F.lit(0).cast("long")
    own = F.when(F.col("previous").isNotNull(), F.struct(F.col("src_file").alias("file"), F.col("n").alias("own"), zero.alias("earlier")))
    later = F.when(F.col("next_file").isNotNull(), F.struct(F.col("next_file").alias("file"), zero.alias("own"), F.col("n").alias("earlier")))
    uses = counts.where("value is not null").join(files.select("src_file", "column_name", "previous", "next_file"), ["src_file", "column_name"])
    uses = uses.select("column_name", "value", F.explode(F.array_compact(F.array(own, later))).alias("use")).select("column_name", "value", "use.*")
    uses = uses.groupBy("file", "column_name", "value").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    shares = running_totals(uses, ("file", "column_name"), ("value",), ("own", "earlier")).withColumnRenamed("file", "src_file")

    compared = files.where("previous is not null").select(
        "src_file", "column_name", F.col("previous.src_file").alias("previous_file"), "missing_share",
        F.col("previous.missing_share").alias("previous_missing_share"), "present", F.col("previous.present").alias("previous_present"),
    )
    gap = F.abs(F.try_divide("running_own", "present") - F.try_divide("running_earlier", "previous_present"))
    totals = compared.select("src_file", "column_name", "present", "previous_present")
    distances = shares.join(totals, ["src_file", "column_name"]).groupBy("src_file", "column_name").agg(F.max(gap).alias("distance"))
    return compared.drop("present", "previous_present").join(distances, ["src_file", "column_name"], "left")
