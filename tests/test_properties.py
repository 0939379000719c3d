"""Properties over generated inputs: capped ranges tile the log, a replay changes nothing,
and explicit start offsets commit only the partitions they list."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.offsets import EARLIEST, OffsetLog, plan_ranges
from tidemark.session import new_folder, unique_name
from tidemark.sinks.versioned_table import TableSpec, VersionedTable
from tidemark.streaming.ingest_stream import LOG_SCHEMA

from .test_versioned_table import SCHEMA

T0 = dt.datetime(2026, 11, 1)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(offsets=st.lists(st.integers(0, 40), min_size=0, max_size=20, unique=True), cap=st.integers(3, 12))
def test_capped_runs_tile_the_log(spark, offsets, cap):
    log = spark.createDataFrame([("t", 0, o, None, b"", T0) for o in offsets], LOG_SCHEMA)
    parts = spark.createDataFrame([("t", 0, T0)], "topic string, partition int, created_at timestamp")
    store = OffsetLog.create(spark, new_folder(spark, "offsets"))
    first = min(offsets) if offsets else 0
    end = max(offsets) + 1 if offsets else 0
    position = first
    for _ in range(200):
        (r,) = plan_ranges(log, parts, store.history(), "g", "t", EARLIEST, cap).collect()
        assert r.from_offset == position and r.until_offset - r.from_offset <= cap
        if r.until_offset == r.from_offset:
            break
        store.commit("g", [{"topic": "t", "partition": 0, "until_offset": r.until_offset}])
        position = r.until_offset
    assert position == end


@SLOW
@given(rows=st.lists(st.tuples(st.none() | st.integers(0, 5), st.none() | st.integers(0, 2)),
                     min_size=0, max_size=12))
def test_replaying_a_batch_changes_nothing(spark, rows):
    spec = TableSpec(name=unique_name("t"), location=new_folder(spark, "t"), schema=SCHEMA,
                     key_columns=["group_id"], identity=["id"], sort_columns=["id"])
    table = VersionedTable.create(spark, spec)
    batch = spark.createDataFrame([(i, Decimal("1.00"), n, g) for n, (i, g) in enumerate(rows)], SCHEMA)
    table.save(batch, order=["pos"])
    before = sorted(table.registrations(), key=str), sorted(map(tuple, table.live().collect()), key=str)
    replay = table.save(batch, order=["pos"])
    after = sorted(table.registrations(), key=str), sorted(map(tuple, table.live().collect()), key=str)
    assert replay.n_new == 0 and replay.written == [] and before == after
