"""Chunked ranks, gaps and global positions agree with brute force across chunk edges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.sequence import global_positions, offset_gaps, rank_by_offset


def sample(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", "c", "far"]:
        spread = 1 << 40 if g == "far" else 200        # "far": jumps much wider than the number of rows
        offsets = sorted(rnd.sample(range(0, spread), 60 if g in ("a", "far") else 7))
        rows += [(g, o) for o in offsets]
    rows.append(("d", 5))                      # a group with one row
    return rows


def test_rank_by_offset_matches_brute_force(spark):
    rows = sample()
    df = spark.createDataFrame(rows, "g string, offset long")
    got = {(r.g, r.offset): (r["rank"], r.first) for r in
           rank_by_offset(df, ["g"], chunks=9, first="first").collect()}
    for g in {r[0] for r in rows}:
        offs = sorted(o for k, o in rows if k == g)
        for i, o in enumerate(offs):
            assert got[(g, o)] == (i + 1, offs[0])


def test_offset_gaps_match_brute_force(spark):
    rows = sample(11)
    df = spark.createDataFrame(rows, "g string, offset long")
    got = {r.g: r for r in offset_gaps(df, ["g"], chunks=9).collect()}
    for g in {r[0] for r in rows}:
        offs = sorted(o for k, o in rows if k == g)
        holes = [b - a - 1 for a, b in zip(offs, offs[1:]) if b - a > 1]
        r = got[g]
        assert (r.first_offset, r.last_offset, r.n_messages) == (offs[0], offs[-1], len(offs))
        assert r.n_gaps == len(holes)
        assert r.largest_gap == (max(holes) if holes else 0)
        assert r.n_missing == offs[-1] - offs[0] + 1 - len(offs)


def test_global_positions_are_a_permutation_in_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5]), rnd.random()) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v double")
    out = global_positions(df, [F.col("k").asc_nulls_first(), F.col("v")], partitions=7).collect()
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.pos)]
    assert sorted(r.pos for r in out) == list(range(1, 301))
    assert ordered == sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
