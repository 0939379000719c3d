"""States as of an event against a walk over all states, newest states, and quarantined messages."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.profile_states import deleted_id, join_as_of, newest_states
from tidemark.sources.tables import load

START = dt.datetime(2026, 1, 1)


def at(minute):
    return START + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("chunks", [1, 7])
def test_events_meet_the_state_of_their_time(spark, chunks):
    draw = random.Random(chunks)
    ids = [1] * 8 + [2, 3, None]        # id 1 is busy and lies in several chunks
    states = [(draw.choice(ids), at(draw.randrange(60)), draw.randrange(3), i, f"s{i}") for i in range(300)]
    events = [(i, draw.choice([*ids, 9]), at(draw.randrange(-5, 70))) for i in range(400)]
    joined = join_as_of(spark.createDataFrame(events, "event long, account long, happened timestamp"),
                        spark.createDataFrame(states, "id long, log_time timestamp, partition int, offset long, name string"),
                        "account", "happened", chunks=chunks)
    assert joined.columns == ["event", "account", "happened", "log_time", "name"]
    got = {r.event: r.name for r in joined.collect()}
    assert len(got) == joined.count() == len(events)
    for event, account, happened in events:
        known = [(t, p, o, name) for i, t, p, o, name in states if i is not None and i == account and t <= happened]
        assert got[event] == (max(known)[3] if known else None)


def test_a_state_after_a_deletion_returns(spark):
    states = spark.createDataFrame([(1, at(0), 0, 0, "a"), (1, at(5), 0, 9, "b"), (2, at(0), 0, 1, "c"), (3, at(4), 1, 0, None), (None, at(4), 1, 0, "d")],
                                   "id long, log_time timestamp, partition int, offset long, name string")
    gone = spark.createDataFrame([(1, at(3), 0, 5), (2, at(0), 0, 2), (4, at(0), 0, 3)], "id long, log_time timestamp, partition int, offset long")
    assert {(r.id, r.name, r.n_messages) for r in newest_states(states, gone).collect()} == {(1, "b", 2), (3, None, 1)}


def test_only_exact_decimal_keys_delete(spark):
    keys = ["7", "007", " 7", "+7", "-7", "7.0", "", "x", None, "99999999999999999999"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", deleted_id(F.col("k").cast("binary")).alias("id"))
    assert {r.k: r.id for r in rows.collect() if r.id is not None} == {"7": 7, "-7": -7}
