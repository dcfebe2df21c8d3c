"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; ``run``
writes every stage's result as Parquet before the next one reads it. All stages
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_copies import near_copies
from tillroll.llm.packing import pack_documents
from tillroll.llm.surrogates import replace_personal_data
from tillroll.llm.toxicity import toxicity
from tillroll.llm.words import word_count
from tillroll.sources.tables import read_table
from tillroll.workspace import staged

#: Copies from this similarity on count as one document.
NEAR_COPY = 0.8
#: A word with the space after it; the first one also with the space before it.
WORD_WITH_SPACE = r"(?:\A[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not judged toxic.

    Rows that share a doc_id are one document and go together; those without one
    are judged text by text.
    """
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("text"), "text"))
    judged = toxicity(docs.withColumn("doc_id", own_id), read_table(spark, tables_dir, "labels"))
    rejected = staged(judged.where("predicted = 1").select(F.col("doc_id").alias("toxic_id")), "toxic")
    return docs.join(rejected, own_id == F.col("toxic_id"), "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest doc_id."""
    copies = staged(near_copies(docs, NEAR_COPY).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new lengths."""
    hidden = replace_personal_data(docs, queries.SURROGATE_KEY)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def reach_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many words as the documents hold, in the target mix: one row for each time a document is read.

    Only what a source has beyond its share is left out; small sources are read
    up to ``queries.MIX_EPOCHS`` times.
    """
    # ids may be missing or repeated; rows with the same id and text are read together
    key = F.xxhash64("doc_id", "text")
    sized = queries.sized_for_mixing(docs.withColumn("doc_id", key))
    sized = staged(sized.groupBy("doc_id", *queries.MIX_LEVELS).agg(F.sum("n_tokens").alias("n_tokens")), "sized-rows")
    tokens = sized.agg(F.sum("n_tokens")).first()[0] or 0
    chosen = mix_sources(sized, queries.MIX_LEVELS, queries.MIX_WEIGHTS, tokens, queries.MIX_EPOCHS, seed=1)
    chosen = staged(chosen.select(F.col("doc_id").alias("chosen_row")), "chosen")
    return docs.join(chosen, key == F.col("chosen_row")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences as pieces of documents with their texts, see ``pack_documents``.

    ``start`` counts the words before a piece. The pieces of a document, joined
    in order, give its text back. A document that is read several times is
    packed once for each time.
    """
    of_text = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "source", word_count("text").alias("n_tokens"), F.xxhash64("text").alias("cluster"), of_text.alias("row_text"))
    copy = F.row_number().over(Window.partitionBy("row_text").orderBy("source"))
    rows = staged(rows.withColumn("row", F.xxhash64("row_text", copy)), "rows-to-pack")
    pieces = pack_documents(rows.select(F.col("row").alias("doc_id"), "source", "n_tokens", "cluster")).withColumnRenamed("doc_id", "row")
    pieces = pieces.join(rows.select("row", "row_text", "doc_id"), "row")
    texts = docs.select(of_text.alias("row_text"), "text").dropDuplicates(["row_text"])
    words = F.regexp_extract_all("text", F.lit(WORD_WITH_SPACE), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")), "")
    text = F.when(F.col("n_tokens") > 0, part).otherwise(F.col("text"))
    return pieces.join(texts, "row_text").select("bin_id", "doc_id", "start", "n_tokens", "source", text.alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("source_mix", reach_target_mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
