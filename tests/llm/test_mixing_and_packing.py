"""Budgets, epochs and packing against plain recomputation."""

import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import mixing
from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import pack_documents


def made_up_documents(n=600):
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["a", "b", "c", None]
    return [(i, rng.choice([0, 1, 7, 40, 900]), rng.choice(["en", "de"]), rng.choice(sources), "x") for i in range(n)]


def fill(budget, children):
    """Divide ``budget`` by weight among (name, weight, room), passing on what does not fit."""
    given, left = {}, dict((c[0], c) for c in children)
    while left:
        share = budget / (sum(c[1] for c in left.values()) or 1)
        full = [c for c in left.values() if c[2] <= share * c[1]]
        if not full:
            return given | {n: share * w for n, w, _ in left.values()}
        for name, _, room in full:
            given[name] = room
            budget -= room
            del left[name]
    return given


@pytest.mark.parametrize(("tokens", "epochs"), [(20_000, 1), (300_000, 3), (10**9, 2)])
def test_leaves_get_their_budgets(spark, monkeypatch, tokens, epochs):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 10)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, lang string, source string, budget string")
    supply = defaultdict(Counter)
    for _, n, lang, source, _ in rows:
        supply[lang][source or ""] += n
    room = {k: sum(v.values()) * epochs for k, v in supply.items()}
    by_lang = fill(min(tokens, sum(room.values())), [(k, {"en": 3}.get(k, 1), r) for k, r in room.items()])
    expected = {(k, s): b for k, v in supply.items() for s, b in fill(by_lang[k], [(s, {"c": 0}.get(s, 1), n * epochs) for s, n in v.items()]).items()}
    weights = {"lang": {"en": 3}, "source": {"c": 0}}
    chosen = mix_sources(docs, ["lang", "source"], weights, tokens, epochs, seed=4).collect()
    taken = Counter()
    for r in chosen:
        taken[r.lang, r.source] += r.taken
    assert all(abs(taken[k] - b) <= 1 for k, b in expected.items())
    assert len({(r.doc_id, r.epoch) for r in chosen}) == len(chosen)
    assert sum(r.taken < r.n_tokens for r in chosen) <= len(expected)
    assert mix_sources(docs.limit(0), ["lang", "source"], weights, tokens).count() == 0


def test_packing_keeps_every_token_and_rule(spark):
    rows = [(i, None if i == 5 else n * 3, source, i % 50 if i % 3 else None, "x") for i, n, _, source, _ in made_up_documents()]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long, bin_id string")
    pieces = pack_documents(docs, capacity=1000, per_source=4, share_rows=300).collect()
    of, bins = {r[0]: r for r in rows}, defaultdict(list)
    spans = defaultdict(list)
    for p in pieces:
        bins[p.bin_id].append(p)
        spans[p.doc_id].append((p.start, p.n_tokens))
    for i, n, *_ in rows:
        at = 0
        for start, size in sorted(spans[i]):
            assert start == at
            at += size
        assert at == (n or 0)
    for held in bins.values():
        assert sum(p.n_tokens for p in held) <= 1000
        assert max(Counter(p.source for p in held).values()) <= 4
        clusters = [("own", p.doc_id) if of[p.doc_id][3] is None else of[p.doc_id][3] for p in held]
        assert len(set(clusters)) == len(clusters)
    assert pack_documents(docs.limit(0)).count() == 0
