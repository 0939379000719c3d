"""Streaming ingest resumes from its checkpoint without rereading committed micro-batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans.profiles import PROFILE_TOPIC
from tidemark.sources.tables import load


def land(log, folder: str, part: int, lo: int, hi: int) -> None:
    """Write the log rows with lo <= offset < hi as one new file in the landing folder."""
    rows = log.where((F.col("offset") >= lo) & (F.col("offset") < hi))
    rows.coalesce(1).write.parquet(os.path.join(folder, f"batch-{part}"))


def test_progress_report_accounts_for_every_added_row(spark, sf001):
    from tidemark.operators import merge
    from tidemark.plans.decode_reports import decode_to_table_rows
    from tidemark.plans.profiles import PROFILE_SCHEMA, live_profiles
    from tidemark.streaming.ingest_stream import stream_progress_report

    report = stream_progress_report(spark, sf001).collect()
    assert len(report) == 1                    # the restart reads no committed micro-batch again
    (row,) = report
    log = load(spark, sf001, "profile_log").where(F.col("topic") == PROFILE_TOPIC).count()
    assert row.n_read == log and 0 < row.n_quarantined < row.n_read
    decoded = decode_to_table_rows(spark, sf001)
    unique = merge.dedup(decoded.select(*PROFILE_SCHEMA.fieldNames(), "partition", "offset"), ["id"],
                         ["partition", "offset"]).select(*PROFILE_SCHEMA.fieldNames())
    expected_new = merge.new_rows(unique, live_profiles(spark, sf001), ["group_id"], ["id"]).count()
    assert row.n_new == expected_new
    assert row.rows_written >= row.n_new
