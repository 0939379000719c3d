"""Withdrawing, erasing, replacing, expiring and widening on small tables made here."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.session import new_folder
from tidemark.sinks.batch_journal import BatchJournal
from tidemark.sinks.versioned_table import VersionedTable

from .test_versioned_table import SCHEMA, batch, live, new_table


def content(table):
    return sorted(((r.id, r.amount, r.group_id) for r in table.live().collect()), key=repr)


def file_names(table, group):
    rows = table.files().filter(F.col("group_id").eqNullSafe(F.lit(group))).select("_metadata.file_path", "_metadata.file_modification_time")
    return {tuple(r) for r in rows.distinct().collect()}


def merged(spark, batches, skip=None):
    table = new_table(spark)
    journal = BatchJournal(spark, new_folder(spark, "journal"), SCHEMA)
    for number, rows in batches.items():
        if number != skip:
            table.save(batch(spark, rows), order=["pos"], journal=journal, number=number)
    return table, journal


def test_saves_count_and_read_only_what_they_need(spark):
    table = new_table(spark)
    table.save(batch(spark, [(i, Decimal(1), i, i % 2) for i in range(10)]), order=["pos"])
    result = table.save(batch(spark, [(50, Decimal(1), 0, 0), (None, Decimal(1), 1, 0), (3, Decimal(1), 2, 1)]), order=["pos"])
    assert [(w["group_id"], w["n_live"], w["n_new"]) for w in result.written] == [(0, 5, 2)]
    assert table.sizes[0, 2] == 7
    later_run = VersionedTable(spark, table.spec)
    result = later_run.save(batch(spark, [(51, Decimal(1), 0, 0), (None, Decimal(1), 1, 0)]), order=["pos"])
    assert [(w["n_live"], w["n_new"]) for w in result.written] == [(7, 1)]


def test_a_large_group_is_written_as_several_sorted_files(spark):
    spec = replace(new_table(spark).spec, rows_per_file=20)
    table = VersionedTable(spark, spec)
    table.save(batch(spark, [(i, Decimal(1), i, None if i < 100 else i) for i in range(105)]), order=["pos"])
    files = table.files().groupBy("group_id", F.col("_metadata.file_path").alias("file")).count().collect()
    assert 3 <= sum(f.group_id is None for f in files) <= 5 and sum(f.group_id is not None for f in files) == 5
    assert table.live().count() == 105
