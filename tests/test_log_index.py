"""Bounds from the index and counts from running sums, against scans of the log."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.joins import count_in_ranges


def part(spark, folder, name, rows):
    spark.createDataFrame(rows, "topic string, partition int, offset long").coalesce(1).write.parquet(f"{folder}/day={name}")


def read(spark, folder, *days):
    return spark.read.parquet(*(f"{folder}/day={d}" for d in days))


def test_messages_in_many_ranges(spark):
    draw = random.Random(4)
    log = [("t", draw.choice([0, 0, 0, 1]), draw.choice([i, i * 10**12])) for i in range(200)]
    ranges = [(i, "t", draw.choice([0, 1, 2]), a, a + draw.choice([-3, 0, 1, 50, 10**14])) for i in range(60) for a in [draw.randrange(210)]]
    frame = spark.createDataFrame(ranges + ranges[:5], "n long, topic string, partition int, low long, high long")
    messages = spark.createDataFrame(log, "topic string, partition int, offset long")
    for upper in (None, "high"):
        for max_rows in (1000, 9):
            got = count_in_ranges(messages, frame, "low", upper, max_rows=max_rows).collect()
            assert len(got) == 65
            for r in got:
                assert r.n_messages == sum(p == r.partition and r.low <= o and (not upper or o < r.high) for _, p, o in log)
    assert count_in_ranges(messages, frame.filter(F.lit(False)), "low").count() == 0
