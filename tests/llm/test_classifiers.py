"""Toxicity and quality on held-out documents that the test makes up."""

import random

import numpy as np
import pytest

from tillroll.llm.quality import quality
from tillroll.llm.toxicity import DISCOUNT, SHARED, ClassModels, Table, toxicity

ODD = [None, "", " \n", "x", "é" * 3000]


def made_up_corpus(bad):
    """Documents of random words; every fourth one also holds two of the invented words in ``bad``."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "se", "lu", "mi"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(800):
        words = [word() for _ in range(rng.randint(5, 120))]
        if i % 4 == 0:
            for _ in range(2 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", "ta", "no", "se"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows + [(1000 + i, t, None) for i, t in enumerate(ODD)]


@pytest.mark.parametrize(("judge", "label"), [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_documents(spark, judge, label):
    rows = made_up_corpus(["grobak", "zwefik"])
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], f"doc_id long, {label} int")
    got = {r.doc_id: r for r in judge(docs, labels).collect()}
    assert set(got) == {i for i, _, _ in rows}
    assert all(0 <= r.score <= 1 for r in got.values())
    held_out = [(got[i].score, y) for i, _, y in rows if y is not None and got[i].held_out]
    pairs = [(a > b) + (a == b) / 2 for a, x in held_out if x for b, y in held_out if not y]
    assert len(held_out) > 100 and sum(pairs) / len(pairs) > 0.95


@pytest.mark.parametrize(("judge", "label"), [(toxicity, "toxic"), (quality, "quality")])
def test_nothing_to_learn_from(spark, judge, label):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    assert [r.score for r in judge(docs, labels).collect()] == [0.5, 0.5]
    assert judge(docs.limit(0), labels).count() == 0


def test_expressions_outside_the_sample_are_known(spark):
    stems = [a + b + c for a in ("gro", "zwe", "kra", "plu", "fje") for b in ("ba", "fi", "xo", "du") for c in ("k", "v")]
    rows = made_up_corpus(stems)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    few = {r.doc_id: r.evidence for r in toxicity(docs, labels, rows_per_class=20).collect()}
    assert few == {r.doc_id: r.evidence for r in toxicity(docs, labels).collect()}


def test_lookup_keeps_every_key():
    keys = np.random.default_rng(1).permutation(np.arange(1, 600_001, dtype=np.uint64))
    seen, values = Table.of(keys[:300_000], np.arange(300_000)).find(keys)
    assert seen[:300_000].all() and not seen[300_000:].any() and (values[:300_000] == np.arange(300_000)).all()
    assert not Table.of(keys[:0], np.zeros(0)).find(keys)[0].any()


def test_smoothed_probabilities_equal_a_recount():
    """Interpolated Kneser-Ney, written out over strings: each class backs off to the kinds of letters seen before a shorter run."""
    rng, longest = random.Random(3), 6
    texts = [["".join(rng.choice("abc") for _ in range(rng.randint(1, 8))) for _ in range(40)] for _ in range(2)]
    seen = [{}, {}]
    for label, words in enumerate(texts):
        for word in words:
            spaced = f" {word} "
            for end in range(2, len(spaced) + 1):
                run = spaced[max(0, end - longest) : end]
                seen[label][run] = seen[label].get(run, 0) + 1

    def counts(label, size):
        """Runs of ``size`` letters: those that start a word count by occurrence, others by the different letters before them."""
        out = {run: n for run, n in seen[label].items() if len(run) == size}
        for run in counts(label, size + 1) if size < longest else ():
            out[run[1:]] = out.get(run[1:], 0) + 1
        return out

    own = [{size: counts(label, size) for size in range(1, longest + 1)} for label in (0, 1)]
    both = {size: {r: own[0][size].get(r, 0) + own[1][size].get(r, 0) for r in own[0][size] | own[1][size]} for size in range(1, SHARED + 1)}

    def chance(label, run):
        if not run:
            return 1 / 256
        table = both[len(run)] if len(run) <= SHARED else own[label][len(run)]
        after = [n for r, n in table.items() if r[:-1] == run[:-1]]
        below = chance(label, run[1:])
        return (max(table.get(run, 0) - DISCOUNT, 0) + DISCOUNT * len(after) * below) / sum(after) if after else below

    runs = sorted(seen[0] | seen[1])
    code = lambda run: int.from_bytes(run.encode(), "big")
    models = ClassModels.counted(np.array([code(r) for r in runs], np.uint64), np.array([[s.get(r, 0) for r in runs] for s in seen], float))
    longer = [r for size in range(SHARED + 1, longest + 1) for r in own[0][size] | own[1][size]]
    known, ratio = models.runs.find(np.array([code(r) for r in longer], np.uint64))
    assert known.all() and len(longer) > 100
    assert ratio == pytest.approx([np.log(chance(1, r) / chance(0, r)) for r in longer], abs=1e-5)
