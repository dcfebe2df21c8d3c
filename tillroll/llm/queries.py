"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, tables_dir), reads its whole table and returns one
row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, packing, surrogates, url_filter
from tillroll.llm import near_copies as copies
from tillroll.llm import nearest_vectors as nearest
from tillroll.llm import phrases
from tillroll.llm import quality as subwords
from tillroll.llm import top_matches as matches
from tillroll.llm import toxicity as class_models
from tillroll.llm import vector_links as links
from tillroll.llm.words import word_count
from tillroll.sources.tables import read_table
from tillroll.workspace import staged

#: (verdict, host, path), see ``url_filter``.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: The tree of sources: long and short texts, then language, then source. Sources weigh the same.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}
LONG_WORDS = 500
#: How often a small source may be read to reach its weight.
MIX_EPOCHS = 4
#: The demonstration key; a deployment passes its own secret.
SURROGATE_KEY = "tillroll"


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies or near-copies of an earlier one, over whole texts."""
    return copies.near_copies(read_table(spark, tables_dir, "documents"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates of others with the same label."""
    return links.vector_links(read_table(spark, tables_dir, "embeddings"))


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return matches.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together far more often than apart."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return class_models.toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, learned from the labelled ones."""
    return subwords.quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 words that mix sources and never hold two copies or near-copies of a text."""
    docs = read_table(spark, tables_dir, "documents")
    groups = copies.near_copies(docs).where("doc_id is not null").select("doc_id", "component_id").dropDuplicates(["doc_id"])
    sized = docs.select("doc_id", "source", word_count("text").alias("n_tokens"), F.xxhash64("text").alias("same_text"))
    # a row without doc_id is in no group; its exact copies are still kept apart
    return packing.pack_documents(sized.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("component_id", "same_text")))


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), SURROGATE_KEY)


def sized_for_mixing(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the levels of the source tree, written once since mixing reads them several times."""
    sized = docs.select("doc_id", "lang", "source", word_count("text").alias("n_tokens"))
    return staged(sized.withColumn("domain", F.when(F.col("n_tokens") >= LONG_WORDS, "long").otherwise("short")), "sized")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many tokens as the documents hold, in the target mix; small sources are read up to four times."""
    sized = sized_for_mixing(read_table(spark, tables_dir, "documents"))
    tokens = sized.agg(F.sum("n_tokens")).first()[0] or 0
    return mixing.mix_sources(sized, MIX_LEVELS, MIX_WEIGHTS, tokens, MIX_EPOCHS, seed=1)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
