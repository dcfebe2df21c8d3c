"""Near-copy components against a comparison of every pair of sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.near_copies import SetTest, linked, near_copies

WORD = r"[^\x20\x09-\x0d]+"


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def expected(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_documents(seed):
    """Texts made up for the test: originals, edited copies, chains of edits, exact copies, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(60, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            base = list(base)
            base[rng.randrange(len(base))] = word()
            texts += [" ".join(base)] * rng.randint(1, 2)
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(40)) for _ in range(10)]
    texts += [None, "", " \n\t", "one", "ONE", "one two three four", "One\ttwo three four", "é É è", " ".join(word() for _ in range(30_000))]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize(("seed", "limits"), [(1, {}), (2, {"group_rows": 3}), (3, {"group_items": 300})])
def test_components_match_all_pairs(spark, seed, limits):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, **limits).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tasks_of_a_loosely_linked_group_stay_small(spark):
    sets = {i: b"".join((1000 * (i % 60) + k).to_bytes(8, "little") for k in range(5)) for i in range(120)}
    members = spark.createDataFrame([(7, i, bytearray(x)) for i, x in sets.items()], "group long, doc_id long, item binary")
    parts = spark.createDataFrame([(7, 8)], "group long, parts long")

    def make(items):
        if len(items) > 60:
            raise MemoryError(f"{len(items)} members in one task")
        return SetTest(0.85, items)

    links = {(min(r), max(r)) for r in linked(members, parts, make).collect()}
    assert links == {(i, i + 60) for i in range(60)}
