"""Missing and repeated ids, odd texts and clashing column names, in every operator and pipeline stage.

All texts, persons and URLs are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_copies import near_copies
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import quality
from tillroll.llm.surrogates import replace_personal_data
from tillroll.llm.token_counts import token_counts
from tillroll.llm.top_matches import top_matches
from tillroll.llm.toxicity import toxicity
from tillroll.llm.url_filter import filter_urls
from tillroll.llm.vector_links import vector_links

CLASHES = (
    "group part item label fold score held_out predicted size first copies component entity surrogate surrogates value kind own row share cluster "
    "budget range draw taken epoch node u v parts bands features prediction path host rule depth length key links block"
).split()
CALM, RUDE = "the sky is calm over green fields today and we walk home ", "you fool you trash get lost "
ODD = [
    (None, "no id but a mail to a.b@corp.com"),
    (None, None),
    (1, CALM * 3 + "w1 mail a1@b.com"),
    (1, "other text of the same id, call 630-555-1234"),
    (200, None),
    (201, ""),
    (202, " \n"),
    (203, "word " * 200_000),
    (204, "\x00 é 😀 Mr Ann"),
]


def with_clashes(df):
    return df.select("*", *(F.lit("x").alias(c) for c in CLASHES if c not in df.columns))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, CALM * 3 + f"w{i} mail a{i}@b.com", "en", "a") for i in range(40)] + [(100 + i, RUDE * 4 + f"x{i}", "de", "b") for i in range(40)]
    df = spark.createDataFrame(rows + [(*r, None, None) for r in ODD], "doc_id long, text string, lang string, source string")
    return with_clashes(df.withColumn("n_chars", F.length("text").cast("long"))).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 1) for i in range(40)] + [(None, 1, 1), (1, None, None), (5, 1, 0), (999, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash")).withColumn("label", F.lit("clash"))


@pytest.mark.parametrize("score", [toxicity, quality])
def test_classifiers_score_every_row(docs, labels, score):
    got = score(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.predicted for r in got if r.doc_id == 110} == {int(score is toxicity)}
    assert score(docs, labels.limit(0)).where("score != 0.5").count() == 0
    assert score(docs.limit(0), labels).count() == 0


def test_near_copies_with_odd_ids(docs):
    got = near_copies(docs).collect()
    assert len(got) == docs.count()
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    assert len({r.component_id for r in got if r.doc_id == 1}) == 1


def test_surrogates_reach_rows_without_and_with_repeated_ids(docs):
    got = replace_personal_data(docs, "key")
    assert got.columns == docs.columns and got.count() == docs.count()
    assert got.where(r"text like '%corp.com%' or text like '%555-1234%' or text like '%@b.com%'").count() == 0
    assert got.where("text is null").count() == 2 and got.where("entity != 'x' or surrogates != 'x'").count() == 0


def test_mixing_and_packing(docs):
    sized = docs.withColumn("n_tokens", F.length("text"))
    chosen = mix_sources(sized, ["lang", "source"], {"lang": {"en": 2}}, 10**9)
    assert chosen.count() == sized.where("n_tokens > 0").count()
    total = F.sum("n_tokens")
    assert pack_documents(sized).agg(total).first() == sized.agg(total).first()


def test_vectors(spark):
    odd = [(None, [1.0, 1.0, 1.0]), (1, [1.0, 1.0, 2.0]), (70, None), (71, []), (72, [0.0] * 3), (73, [float("nan"), 1.0, 1.0]), (74, [None, 1.0, 1.0])]
    rows = [(i, [float(i % 7), 1.0, 2.0], 1) for i in range(60)] + [(i, x, 1) for i, x in odd] + [(76, [1.0, 1.0, 1.0], None)]
    vectors = with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = vector_links(vectors).collect()
    assert len(got) == len(rows)
    alone = [r for r in got if r.vec_id is None or r.vec_id >= 70]
    assert all(r.n_links == 0 and r.kept and r.component_id == r.vec_id for r in alone)
    best = top_matches(vectors, vectors.union(vectors).where("vec_id % 50 = 0 or vec_id is null"), 3).collect()
    assert sorted((r.query_id, r["rank"]) for r in best) == [(q, k) for q in (0, 50) for k in (1, 2, 3)]
    assert vector_links(vectors.limit(0)).count() == 0 and top_matches(vectors.limit(0), vectors).count() == 0


def test_urls_and_token_files(spark):
    rows = [(i, f"https://a{i}.net/es/{i}") for i in range(9)] + [(i, f"https://b{i}.com/?a={i}") for i in range(9)]
    pages = with_clashes(spark.createDataFrame([*rows, (None, "http://c.org/"), (7, None), (7, ""), (8, "no scheme")], "page_id long, url string"))
    got = filter_urls(pages, [("allow", "com", "/"), ("block", "net", "/es/")])
    assert got.count() == pages.count() and got.where("verdict is null or host is null or path is null").count() == 0
    files = [("a", bytearray(b"\1\0\2\0\2\0\5\0")), ("b", None), (None, bytearray(b"\1\0\2\0")), ("c", bytearray())]
    counts = token_counts(with_clashes(spark.createDataFrame(files, "path string, content binary").drop("key")), 2)
    assert sorted((r.path or "", r.document, r.n_tokens) for r in counts.collect()) == [("", 0, 1), ("a", 0, 1), ("a", 1, 0), ("a", 2, 1)]


def test_pipeline_stages(spark, docs, labels, scratch_dir):
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0, name
        kept = stage(spark, docs, scratch_dir)
        if name != "packing":
            assert kept.columns == docs.columns
        assert 0 < kept.count()
