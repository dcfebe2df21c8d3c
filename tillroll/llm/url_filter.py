"""Allow or block pages by their URL: by rules, and else by gradient-boosted trees.

A rule names a host and a path; it fits that host and all its subdomains where
the page's path starts with the rule's. The longest fitting rule decides. URLs
that rules decide are the labelled examples from which the trees learn to judge
the rest by lexical features: length, depth, share of digits, entropy of the
characters, number of parameters, and how often URLs with the same host suffix
were blocked. Features and trees run as DataFrame operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import staged

#: The trees learn from at most this many labelled URLs, taken in the order of a hash.
FIT_ROWS = 20_000
TREES, DEPTH = 10, 4
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked"]
#: A suffix counts as if it had this many more URLs with the average share of blocked ones.
SUFFIX_PRIOR = 20.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``; both empty for null or without it."""
    after = F.coalesce(F.when(url.contains("://"), F.split(url, "://", 2)[1]), F.lit(""))
    return F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path) that fits host and path, as (rule, verdict), else null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        best = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda a, c: a - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digits"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. ``rules``
    are (``allow`` or ``block``, host, path). ``rule`` is null where the trees
    decide. A URL that is null or has no ``://`` has an empty host and path and is
    judged like any other. Where the rules label URLs of one kind only, or none,
    the trees cannot learn and the rest is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("by_rule", fitting_rule(rules))
    parsed = _lexical(parsed).withColumn("label", (F.col("by_rule.verdict") == "block").cast("double"))
    labelled = parsed.where("label is not null")
    kinds = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    result = ["page_id", "host", "path", F.col("by_rule.rule").alias("rule")]
    if len(kinds) < 2:
        return parsed.select(*result, F.coalesce("by_rule.verdict", F.lit("allow")).alias("verdict"))
    average = kinds[1.0] / sum(kinds.values())
    blocked = (F.sum("label") + SUFFIX_PRIOR * average) / (F.count("*") + SUFFIX_PRIOR)
    suffixes = staged(labelled.groupBy("suffix").agg(blocked.alias("suffix_blocked")), "url-suffixes")
    known = lambda urls: urls.join(suffixes, "suffix", "left").withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(average)))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = staged(known(labelled.orderBy(F.xxhash64("page_id")).limit(fit_rows)).select("label", *FEATURES), "url-sample")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vector.transform(sample))
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(vector.transform(known(parsed))).select(*result, F.coalesce("by_rule.verdict", judged).alias("verdict"))
