"""Catalog partition specs: escaping, the null partition and typed values, on the driver and in Spark."""

from __future__ import annotations

import re
import datetime as dt

from pyspark.sql import types as T

from tidemark.functions.keys import path_safe_key
from tidemark.operators.partitions import parse_specs
from tidemark.sinks.versioned_table import parse_spec_text, unescape_path_name

KEYS = T.StructType([T.StructField("segment", T.StringType()), T.StructField("day", T.DateType()),
                     T.StructField("group_id", T.IntegerType())])

# Made-up catalog listings for the test, escaped the way partition folders are named.
SPECS = [
    ("segment=x%3Ay%2Fz/day=2026-11-01/group_id=7/partition_version=10", ("x:y/z", dt.date(2026, 11, 1), 7, 10)),
    ("segment=%2541/day=2026-11-02/group_id=__HIVE_DEFAULT_PARTITION__/partition_version=2",
     ("%41", dt.date(2026, 11, 2), None, 2)),
    ("segment=__HIVE_DEFAULT_PARTITION__/day=2026-11-03/group_id=007/partition_version=9",
     (None, dt.date(2026, 11, 3), 7, 9)),
    ("segment=o%27hara a%3Db+c/day=2026-11-04/group_id=-1/partition_version=1",
     ("o'hara a=b+c", dt.date(2026, 11, 4), -1, 1)),
]


def test_unescape():
    assert unescape_path_name("a%3Ab%2F%25") == "a:b/%"
    assert unescape_path_name("Überkunde +") == "Überkunde +"


def test_specs_parse_the_same_on_the_driver_and_in_spark(spark):
    for spec, expected in SPECS:
        got = parse_spec_text(spec, KEYS)
        assert (got["segment"], got["day"], got["group_id"], got["partition_version"]) == expected
    frame = spark.createDataFrame([(s,) for s, _ in SPECS], "partition_spec string")
    order = lambda t: tuple((x is None, str(x)) for x in t)
    rows = sorted((tuple(r) for r in parse_specs(frame, KEYS).collect()), key=order)
    assert rows == sorted((e for _, e in SPECS), key=order)


def test_path_safe_keys_have_one_form_for_every_length(spark):
    long_a = "segment " * 50
    values = ["", None, "007", "7", "x:y/z", long_a, long_a + "!"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r.k for r in frame.select(path_safe_key(frame["v"]).alias("k")).collect()]
    assert out[:2] == [None, None]
    assert len(set(out[2:])) == 5 and all(re.fullmatch("[0-9a-f]{64}", k) for k in out[2:])
