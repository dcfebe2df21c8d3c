"""Token counts of flat files and URL verdicts."""

import random

import pytest

from tillroll.llm import token_counts as counts
from tillroll.llm.token_counts import token_counts
from tillroll.llm.url_filter import filter_urls


@pytest.mark.parametrize(("width", "block"), [(2, 7), (4, 64), (2, 1 << 20)])
def test_token_counts_of_a_round_trip(spark, width, block):
    rng = random.Random(width + block)
    files, expected = [("empty", b""), ("none", None)], set()
    for name in ("one", "two", "open"):
        ids = []
        for k in range(60):
            size = rng.choice([0, 1, 3, 30])
            closed = name != "open" or k < 59
            size += not closed
            expected.add((name, k, len(ids), size, closed))
            ids += [rng.randint(3, 500) for _ in range(size)] + [2] * closed
        files.append((name, b"".join(i.to_bytes(width, "little") for i in ids)))
    got = token_counts(spark.createDataFrame(files, "path string, content binary"), 2, width, block).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_large_token_files_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counts, "TASK_BYTES", 1000)
    rng = random.Random(3)
    sizes = [rng.choice([0, 5, 40, 900]) for _ in range(80)]
    folder = tmp_path / "a folder 100% new"
    folder.mkdir()
    (folder / "ids.bin").write_bytes(b"".join(b"\7\0" * n + b"\2\0" for n in sizes))
    (folder / "none.bin").write_bytes(b"")
    files = spark.read.format("binaryFile").load(str(folder)).select("path", "length")
    found = counts.token_counts(files, 2, block_bytes=600)
    assert [r.n_tokens for r in found.orderBy("document").collect()] == sizes
    twice = counts.token_counts(files.union(files), 2, block_bytes=600).groupBy("document", "n_tokens").count()
    assert sorted((r.document, r.n_tokens, r["count"]) for r in twice.collect()) == [(k, n, 2) for k, n in enumerate(sizes)]
    assert counts.token_counts(files.limit(0), 2).count() == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_url_rules_and_learned_verdicts(spark):
    cases = {
        "https://A.Example.COM/en/1?x=1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "http://x.net?/es/": ("x.net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = [*cases, *(f"http://h{i}.net/es/{'9' * (i % 40)}?a={i}" for i in range(60)), *(f"http://h{i}.com/a" for i in range(60))]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, length int")
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert got[i][:3] == (host, path, rule) and got[i][3] in ([verdict] if verdict else ["allow", "block"])
    assert filter_urls(pages.limit(0), RULES).count() == 0
