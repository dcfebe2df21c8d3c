"""Spelling variants against comparisons of every pair of words."""

import random
import re
from collections import Counter

from tillroll.llm.spelling_variants import spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts, least_letters=7, least_count=2):
    small = {c: c + 32 for c in range(65, 91)}
    counts = Counter(run.translate(small) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def found(spark, texts):
    # the columns that share names with the result are ignored
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = spelling_variants(docs)
    assert rows.columns == COLUMNS
    return [tuple(r) for r in rows.collect()]


def test_equals_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    syllables = ["an", "ter", "tion", "He", "É", "ßu", "ÿ", "ring", "Th", "oo"]
    words = ["".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(60)]
    typed = []
    for w in words * 3:
        k = draw.randrange(len(w))
        typed += [w] * draw.choice([1, 2, 30, 400]) + [w[:k] + w[k + 1 :], w[:k] + "q" + w[k:], w[:k] + "z" + w[k + 1 :]] * draw.choice([1, 2, 3])
    draw.shuffle(typed)
    texts = [" ".join(typed[k : k + 50]) + "." for k in range(0, len(typed), 50)] + [None, "", "short words", "1234567 1234567"]
    rows = found(spark, texts)
    assert len(rows) > 100 and any(r[1] != r[2] for r in rows if r[1])
    assert set(rows) == expected(texts) and len(rows) == len(set(rows))


def test_words_with_the_same_letters_fill_several_rows(spark):
    draw = random.Random(5)
    anagrams = {"".join(draw.sample("abcdefgh", 8)) for _ in range(90)}
    texts = [" ".join(sorted(anagrams))] * 2 + ["abcdefghi abcdefgi"] * 2
    assert set(found(spark, texts)) == expected(texts)


def test_no_words_no_rows(spark):
    assert found(spark, [None, "", "a b c"]) == []
