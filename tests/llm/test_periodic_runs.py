"""Periodic passages against a search of every period at every position."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.corpus_jobs import run_report
from tidemark.llm.periodic_runs import find_runs, periodic_runs


def every_run(symbols, min_length):
    found = {}
    for p in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + p < len(symbols):
            end = start
            while end + p < len(symbols) and symbols[end] == symbols[end + p]:
                end += 1
            if end > start and end - start + p >= max(min_length, 2 * p):
                found.setdefault((start, end - start + p), p)
            start = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.sampled_from([1, 2, 5, 12]))
def test_runs_of_any_sequence(symbols, min_length):
    assert find_runs(symbols, min_length) == every_run(symbols, min_length)


def test_texts_with_and_without_periodic_passages(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one two three", "la " * 5000, ("do re mi " * 4).strip(), "  x y " * 7]
    for _ in range(60):
        words = [draw.choice("abcdef") for _ in range(draw.randrange(60))]
        texts.append(" ".join(words + words[-draw.randrange(1, 9):] * draw.randrange(6)))
    texts += texts[:8]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")
    got = periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    for row in got.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = every_run(words, 12) if len(words) < 1000 else [(0, 5000, 1)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_the_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "- " + "c " * 13), (2, None)], "doc_id long, text string")
    one, two = run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 13, 13, 1, 13000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 and len(two.runs_sha256) == 64
    assert run_report(docs.limit(0)).count() == 0
