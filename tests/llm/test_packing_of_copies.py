"""Near-copies and the sequences they are packed into."""

from tillroll.llm import queries


def test_near_copies_never_share_a_sequence(spark, scratch_dir):
    text = " ".join(f"Word{i}" for i in range(200))
    texts = [text, text.lower(), text.replace(" ", "  "), text + " more", "something else entirely in a few words"]
    docs = spark.createDataFrame([(i, t, "abcde"[i]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    of = {r.doc_id: r.bin_id for r in queries.pack_documents(spark, scratch_dir).collect()}
    assert len(of) == 5 and len({of[i] for i in range(4)}) == 4
