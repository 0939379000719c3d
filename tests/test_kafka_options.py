"""Kafka reader options assign exactly the planned, non-empty ranges."""

from __future__ import annotations

import json

from tidemark.sources.kafka import range_options


def test_range_options():
    opts = range_options("broker:9092", [
        {"topic": "a", "partition": 1, "from_offset": 5, "until_offset": 9},
        {"topic": "a", "partition": 0, "from_offset": 0, "until_offset": 2},
        {"topic": "a", "partition": 2, "from_offset": 7, "until_offset": 7},
    ])
    assert json.loads(opts["assign"]) == {"a": [0, 1]}
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 0, "1": 5}}
    assert json.loads(opts["endingOffsets"]) == {"a": {"0": 2, "1": 9}}
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
