"""Partition keys, catalog registrations and the live version of each partition.

A versioned table is partitioned by its key columns and then ``partition_version``.
Only *registered* versions are live, and when a key has several registered
versions (an interrupted swap) the highest one wins. Superseded, lower and
never-registered version folders stay on disk but are never read as live.

Catalog listings name partitions as ``col=value/.../partition_version=V`` with
Hive path escaping (``%XX``) and ``__HIVE_DEFAULT_PARTITION__`` for null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "partition_version"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """``left.c <=> right.c`` for every column; Spark plans it as an equi-join key."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def unescape_path_value(text: Column) -> Column:
    """Undo Hive path escaping: ``%XX`` becomes the character, anything else is literal."""
    protected = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.url_decode(protected)


def spec_value(spec: Column, column: str, data_type: T.DataType) -> Column:
    """The typed value of ``column`` in a partition spec string; null for the default partition."""
    raw = F.regexp_extract(F.concat(F.lit("/"), spec), f"/{column}=([^/]*)", 1)
    text = F.when(raw == DEFAULT_PARTITION, F.lit(None).cast("string")).otherwise(unescape_path_value(raw))
    return text.cast(data_type)


def parse_specs(registrations: DataFrame, keys: T.StructType, spec_column: str = "partition_spec") -> DataFrame:
    """Registered ``(keys..., partition_version)`` rows from a catalog listing."""
    spec = F.col(spec_column)
    cols = [spec_value(spec, f.name, f.dataType).alias(f.name) for f in keys.fields]
    return registrations.select(*cols, spec_value(spec, VERSION, T.IntegerType()).alias(VERSION))


def live_versions(registered: DataFrame, key_columns: list[str]) -> DataFrame:
    """Per key: the highest registered version (``live_version``) and how many are registered."""
    return registered.groupBy(*key_columns).agg(
        F.max(VERSION).alias("live_version"),
        F.count_distinct(VERSION).alias("n_registered"),
    )


def live_rows(stored: DataFrame, registered: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of ``stored`` that belong to the live version of their key.

    ``stored`` carries the key columns and an integer-comparable
    ``partition_version``; the result keeps the stored column order with the
    version cast to int. The versions frame has one row per registered key, so
    adaptive execution can broadcast it; the join never groups rows by key.
    """
    versions = live_versions(registered, key_columns).select(*key_columns, "live_version")
    rows = stored.withColumn(VERSION, F.col(VERSION).cast("int"))
    joined = rows.join(versions, null_safe_equal(rows, versions, key_columns) &
                       (rows[VERSION] == versions["live_version"]), "left_semi")
    return joined
