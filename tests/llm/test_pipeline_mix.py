"""The mix of sources inside the pipeline."""

from collections import Counter

import corpus_pipeline


def made_up_documents(spark, en):
    """Long and short documents in the target mix if ``en`` is 5 of each."""
    rows = []
    for words in (600, 400):
        for lang, n in {"en": en, "de": 2, "fr": 2, "es": 1}.items():
            rows += [(len(rows) + k, "word " * (words - 1) + f"{lang}{words}-{k}", lang, "a") for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_nothing_goes_from_documents_in_the_target_mix(spark):
    docs = made_up_documents(spark, 5)
    got = corpus_pipeline.reach_target_mix(spark, docs, "")
    assert sorted(got.collect()) == sorted(docs.collect())


def test_small_sources_are_read_again(spark):
    docs = made_up_documents(spark, 25)
    got = Counter(r.lang for r in corpus_pipeline.reach_target_mix(spark, docs, "").collect())
    assert got["en"] < 50 and got["de"] > 4 and got["fr"] > 4 and got["es"] > 2


def test_joined_pieces_give_the_texts_back(spark):
    texts = [" \n one  two\tthree ", "word " * 9_000 + "end", "word " * 9_000 + "end", "", " \n ", None, "é" * 20]
    docs = spark.createDataFrame([(min(k, 1), t, "en", "a") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {"bin_id", "doc_id", "start", "n_tokens", "source", "text"} == set(pieces[0].asDict())
    assert all(len((p.text or "").split()) == p.n_tokens for p in pieces)
    starts = sorted(p.start for p in pieces if p.n_tokens and p.text.startswith("word") or p.start)
    assert starts == [0, 0, 4096, 4096, 8192, 8192]
    long = sorted({(p.start, p.text) for p in pieces if p.text and "word" in p.text})
    assert "".join(t for _, t in long) == texts[1]
    assert sorted((p.text for p in pieces if not p.text or "word" not in p.text), key=str) == sorted((texts[k] for k in (0, 3, 4, 5, 6)), key=str)
