"""Offset planning, capping, resets and commits on small logs built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.offsets import COMMIT_SCHEMA, EARLIEST, LATEST, OffsetLog, plan_ranges
from tidemark.session import new_folder
from tidemark.sources.log import scan_ranges
from tidemark.streaming.ingest_stream import LOG_SCHEMA

T0 = dt.datetime(2026, 11, 1)


def log_of(spark, offsets, topic="t", partition=0):
    rows = [(topic, partition, o, None, b"\x00", T0) for o in offsets]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def declared(spark, pairs):
    return spark.createDataFrame([(t, p, T0) for t, p in pairs], "topic string, partition int, created_at timestamp")


def ranges(spark, log, parts, offsets, cap=None, reset=EARLIEST, group="g", topic="t"):
    planned = plan_ranges(log, parts, offsets.history(), group, topic, reset, cap)
    return [(r.partition, r.from_offset, r.until_offset) for r in planned.orderBy("partition").collect()]


def test_capped_runs_follow_a_growing_log_with_holes(spark):
    parts = declared(spark, [("t", 0)])
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"))
    assert ranges(spark, log_of(spark, []), parts, offsets, cap=50) == [(0, 0, 0)]

    def run(log):
        (_, low, high), = ranges(spark, log, parts, offsets, cap=50)
        offsets.commit("g", [{"topic": "t", "partition": 0, "until_offset": high}])
        return low, high

    log = log_of(spark, [30, 31, 95])
    assert [run(log), run(log), run(log)] == [(30, 80), (80, 96), (96, 96)]
    assert run(log_of(spark, [30, 31, 95, 200])) == (96, 146)


def test_unknown_topic_fails(spark):
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"))
    with pytest.raises(ValueError):
        ranges(spark, log_of(spark, [0]), declared(spark, [("t", 0)]), offsets, topic="missing")


def test_latest_commit_wins_over_larger_offset(spark):
    seed = spark.createDataFrame([
        (1, "g", "t", 0, 9, dt.datetime(2026, 11, 1)),
        (2, "g", "t", 0, 3, dt.datetime(2026, 11, 2)),   # a rewind after a replay
        (3, "g", "t", 0, 3, dt.datetime(2026, 11, 2)),   # the same commit retried
    ], COMMIT_SCHEMA)
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), seed)
    assert ranges(spark, log_of(spark, range(10)), declared(spark, [("t", 0)]), offsets) == [(0, 3, 10)]


def test_reset_points_and_out_of_range_positions(spark):
    log = log_of(spark, range(5, 20)).unionByName(log_of(spark, range(0, 8), partition=1))
    parts = declared(spark, [("t", 0), ("t", 1), ("t", 2)])
    seed = spark.createDataFrame([(1, "g", "t", 0, 2, T0)], COMMIT_SCHEMA)  # below the first kept offset
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), seed)
    assert ranges(spark, log, parts, offsets) == [(0, 5, 20), (1, 0, 8), (2, 0, 0)]
    assert ranges(spark, log, parts, offsets, reset=LATEST) == [(0, 20, 20), (1, 8, 8), (2, 0, 0)]


def test_cap_never_overflows(spark):
    big = 2**62
    log = log_of(spark, [big, big + 5])
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"))
    assert ranges(spark, log, declared(spark, [("t", 0)]), offsets, cap=2**62) == [(0, big, big + 6)]


def test_range_scan_reads_exactly_the_ranges(spark):
    log = log_of(spark, [0, 1, 2, 5, 9]).unionByName(log_of(spark, [0, 1, 2], partition=1))
    got = scan_ranges(log, [{"topic": "t", "partition": 0, "from_offset": 1, "until_offset": 6},
                            {"topic": "t", "partition": 1, "from_offset": 3, "until_offset": 3}])
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 1), (0, 2), (0, 5)]
    frame = spark.createDataFrame([("t", 0, 1, 6)], "topic string, partition int, from_offset long, until_offset long")
    assert scan_ranges(log, frame).count() == 3
    assert scan_ranges(log, []).count() == 0


def test_many_ranges_use_a_range_join(spark):
    log = spark.createDataFrame([("t", p, o, None, b"\x00", T0) for p in range(600) for o in range(3)], LOG_SCHEMA)
    frame = spark.createDataFrame([("t", p, 1, 3 if p % 2 else 1) for p in range(600)],
                                  "topic string, partition int, from_offset long, until_offset long")
    got = sorted((r.partition, r.offset) for r in scan_ranges(log, frame).collect())
    assert got == [(p, o) for p in range(600) if p % 2 for o in (1, 2)]


def test_many_groups_commit_in_one_append_and_the_last_request_wins(spark):
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), spark.createDataFrame(
        [(7, "g1", "t", 0, 90, T0), (8, "g1", "t", 1, 40, T0)], COMMIT_SCHEMA))
    requests = [(2, "g1", "t", 0, 5), (1, "g1", "t", 0, 60), (3, "g2", "t", 0, 11)]
    offsets.commit_in_order(spark.createDataFrame(
        requests, "request_id long, consumer_group string, topic string, partition int, until_offset long"), ["request_id"])
    got = {(r.consumer_group, r.partition): r.next_offset for r in offsets.positions().collect()}
    assert got == {("g1", 0): 5, ("g1", 1): 40, ("g2", 0): 11}
    assert sorted(r.commit_id for r in offsets.history().collect()) == [7, 8, 9, 10, 11]
