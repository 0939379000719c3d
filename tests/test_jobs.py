"""Whole jobs at sf0.01: ingestion laws, quarantine, drift, streaming restart, JDBC."""

from __future__ import annotations

import os
import uuid

import pytest

from pyspark.sql import functions as F

from tidemark.functions import framing
from tidemark.plans import decode_reports, log_reports, table_reports
from tidemark.sources.tables import load
from tidemark.streaming import ingest_stream


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_plus_valid_is_every_message(spark, sf001):
    bad = log_reports.quarantine_bad_messages(spark, sf001)
    valid = decode_reports.decoded_log(spark, sf001, decode_reports.DRIFT_COLUMNS)
    total = load(spark, sf001, "profile_log").count()
    assert bad.count() + valid.count() == total
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {framing.NULL_VALUE, framing.TOO_SHORT, framing.BAD_MAGIC, framing.UNKNOWN_SCHEMA,
                       framing.UNDECODABLE}
    assert bad.where(F.col("reason").isin(framing.NULL_VALUE, framing.TOO_SHORT)
                     & F.col("schema_id").isNotNull()).count() == 0


def test_schema_drift_uses_the_first_message_schema(spark, sf001):
    out = decode_reports.decode_schema_drift(spark, sf001)
    batch_ids = {r[0] for r in out.select("batch_schema_id").distinct().collect()}
    assert len(batch_ids) == 1
    (batch_id,) = batch_ids
    if batch_id == 101:
        assert out.where(F.col("segment").isNotNull()).count() == 0
    else:
        assert out.where(F.col("match_precision_float").isNotNull()).count() == 0
    assert {r[0] for r in out.select("writer_schema_id").distinct().collect()} == {101, 102}


def test_stream_restart_gives_the_same_ids_once_per_group(spark, sf001):
    ids = ingest_stream.ingest_log_stream(spark, sf001)
    assert ids.count() == ids.distinct().count()
    expected = decode_reports.decoded_log(spark, sf001, decode_reports.DRIFT_COLUMNS, "profile-updates") \
        .select("id").unionByName(table_reports.table_snapshot_scan(spark, sf001).select("id")).distinct()
    assert rows_of(ids) == rows_of(expected)
