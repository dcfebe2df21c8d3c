"""Products whose descriptions share most of their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import staged


def description_words(description: str = "Description"):
    """The distinct words (runs of letters and numbers) of a text in lower case, sorted."""
    runs = F.regexp_extract_all(description, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def similar_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of ids, a < b, whose word sets share at least ``min_percent`` percent of all their words.

    ``sets`` has ``id`` and ``words``, every set once. Words are ranked from rare to
    common. Two sets that are similar enough share a word among the first few of both
    (prefix filtering), so only sets that meet there are compared, and only if their
    sizes and what follows the shared word still allow the similarity.
    """
    each = sets.select("id", F.size("words").alias("size"), F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("n"))
    ranked = each.join(counts, "word").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    least = F.ceil(F.col("size") * min_percent / 100).cast("int")
    firsts = F.slice("ranked", F.lit(1), F.col("size") - least + 1)
    firsts = staged(ranked.select("id", "size", F.posexplode(firsts).alias("place", "first")).select("id", "size", "place", "first.word"), "rare-words")

    other = firsts.select("word", *(F.col(c).alias(f"{c}_b") for c in ("id", "size", "place")))
    rest = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    # At the first shared word, nothing before it is shared.
    shared = rest * (100 + min_percent) >= (F.col("size") + F.col("size_b")) * min_percent
    first = F.min(F.struct("place", shared.alias("possible"))).alias("first")
    met = firsts.join(other, "word").where(F.col("id") < F.col("id_b")).groupBy("id", "id_b").agg(first).where("first.possible")

    words = lambda a, b: sets.select(F.col("id").alias(a), F.col("words").alias(b))
    pairs = met.select(F.col("id").alias("a"), F.col("id_b").alias("b")).join(words("a", "words_a"), "a").join(words("b", "words_b"), "b")
    both = F.size(F.array_intersect("words_a", "words_b"))
    pairs = pairs.select("a", "b", both.alias("shared"), (F.size("words_a") + F.size("words_b") - both).alias("together"))
    return pairs.where(F.col("shared") * 100 >= F.col("together") * min_percent).select("a", "b", (F.col("shared") / F.col("together")).alias("similarity"))


def similar_products(stock: DataFrame, min_percent: int = 80) -> DataFrame:
    """Pairs of product codes with nearly the same description: code_a, code_b, similarity.

    The similarity of two descriptions is the number of words they share over the
    number of words in either; a pair of codes gets its highest. Case, punctuation and
    the order of words do not count. Descriptions that are null or without a word take
    no part. Equal word sets are compared once, however many codes have them.
    """
    described = stock.select("StockCode", description_words().alias("words")).where(F.size("words") > 0).distinct()
    sets = staged(described.groupBy("words").agg(F.count("*").alias("codes")).withColumn("id", F.monotonically_increasing_id()), "word-sets")
    codes = staged(described.join(sets, "words").select("id", "StockCode"), "codes-of-word-sets")

    same = sets.where("codes > 1").select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets.select("id", "words"), min_percent).union(same)
    side = lambda a, code: codes.select(F.col("id").alias(a), F.col("StockCode").alias(code))
    named = pairs.join(side("a", "one"), "a").join(side("b", "two"), "b")
    # A pair of different sets names its codes in either order, one of equal sets in both.
    named = named.where((F.col("one") < F.col("two")) | ((F.col("a") != F.col("b")) & (F.col("one") > F.col("two"))))
    return named.groupBy(F.least("one", "two").alias("code_a"), F.greatest("one", "two").alias("code_b")).agg(F.max("similarity").alias("similarity"))
