"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from tillroll.llm.phrases import collocations

SMALL = {c: c + 32 for c in range(65, 91)}


def expected(rows, top, least, longest=5):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                own.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] == own[p]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), own[p[:k]], own[p[k:]]))
        scored.sort(key=lambda x: (x[0], x[1], x[2].encode()))
        out += [(lang, i, p, -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(scored[:top], 1)]
    return set(out)


def made_up_texts(seed):
    draw = random.Random(seed)
    words = ["The", "the", "of", "Éa", "éa", "x-1", "naïve", "a", "(b)", "word"]
    fixed = ["once upon a time", "of the of the of", "New York", "a a a a a a"]
    texts = []
    for _ in range(150):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 40))]
        texts.append("".join(p + draw.choice([" ", " ", " ", "  ", " \t", ". ", ",", "\n", "\x0b", " ", "!? "]) for p in parts))
    return [(draw.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), (None, " .. ,"), ("fr", "one"), ("en", "a " * 30_000)]


def frame(spark, rows):
    # the columns that share names with the result are ignored
    return spark.createDataFrame([(lang, text, 7, 7) for lang, text in rows], "lang string, text string, n int, doc int")


def test_equals_a_count_of_all_phrases(spark):
    rows = made_up_texts(1)
    for top, least in ((2000, 8), (5, 3)):
        found = collocations(frame(spark, rows).repartition(3), top, least).collect()
        assert len(found) > 10
        assert {tuple(r) for r in found} == expected(rows, top, least) and len(found) == len(set(found))


def test_no_frequent_phrase_no_rows(spark):
    assert collocations(frame(spark, [("en", "one two three"), (None, None)])).count() == 0
    assert collocations(frame(spark, [("en", "a")]).limit(0)).count() == 0
