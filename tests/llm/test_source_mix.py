"""Mixes against targets shared out step by step, and the properties of the rounding."""

from __future__ import annotations

import random
from collections import defaultdict

from tidemark.llm.source_mix import mix_sources


def shared_out(sizes, weights=(1, 2, 3), most=3):
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {s for s in sizes if not sizes[s]}
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def documents(n, seed=1):
    draw = random.Random(seed)
    sources = ["web"] * 5 + ["books", "Zeta", "é", "", None, "tiny"]
    docs = [(i, " ".join("w" * draw.randrange(1, 3) for _ in range(draw.choice([5, 40, 300]))), draw.choice(sources)) for i in range(n)]
    return [d for d in docs if d[2] != "tiny"] + [(n, "only three words", "tiny"), (n + 1, None, "empty"), (n + 2, " \n", "web")]


def test_targets_and_sums(spark):
    docs = documents(9000)
    rows = mix_sources(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, source string, size int")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len((text or "").split())
    targets = shared_out(sizes)
    assert len(rows) == len(docs) and targets["tiny"] == 9
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * r.target + 1e-9
        assert r.taken == r.copies * r.size
        if r.size:
            assert r.copies in (int(r.target / r.source_size + 1e-9), int(r.target / r.source_size + 1e-9) + 1) and r.copies <= 3
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 50, source


def test_chances_are_kept_for_long_and_short_documents(spark):
    docs = [(i, "w " * (1 + i % 7), "b" if i % 4 else "a") for i in range(20000)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    for source in "ab":
        for size in range(1, 8):
            own = [r for r in rows if r.source == source and r.size == size]
            assert abs(sum(r.copies for r in own) / len(own) - own[0].target / own[0].source_size) < 0.05


def test_reruns_and_other_partitions_agree(spark):
    docs = spark.createDataFrame(documents(700), "doc_id long, text string, source string")
    once, again = (sorted(map(tuple, mix_sources(d).collect()), key=str) for d in (docs, docs.repartition(7)))
    assert once == again


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c", "s")] * 3000 + [(2, "d e", "t")] * 100, "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    assert len(rows) == 3100
    for source in "st":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
    assert mix_sources(docs.limit(0)).count() == 0
