"""Reports without a SQL statement, checked against brute force or exact values."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans import decode_reports, log_reports, table_reports
from tidemark.sources.tables import load

from .compare import duckdb_rows


def test_approx_distinct_ids_within_bounds(spark, sf001):
    approx = {r.group_id: r.approx_ids for r in decode_reports.approx_distinct_ids_per_group(spark, sf001).collect()}
    rows = decode_reports.decode_to_table_rows(spark, sf001).select("group_id", "id").collect()
    exact: dict = {}
    for r in rows:
        if r.id is not None:
            exact.setdefault(r.group_id, set()).add(r.id)
    assert set(approx) == {r.group_id for r in rows}
    for g, est in approx.items():
        n = len(exact.get(g, ()))
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_value_size_quantiles_within_bounds(spark, sf001):
    got = {r.topic: r for r in log_reports.approx_value_size_quantiles(spark, sf001).collect()}
    sizes: dict = {}
    for r in load(spark, sf001, "profile_log").where(F.col("value").isNotNull()) \
            .select("topic", F.length("value").alias("n")).collect():
        sizes.setdefault(r.topic, []).append(r.n)
    for topic, values in sizes.items():
        values.sort()
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[topic][name] - exact) <= 0.05 * exact
        assert got[topic].max_bytes == values[-1]


def test_late_rows_match_brute_force(spark, sf001):
    got = {r.group_id: r for r in decode_reports.late_rows_by_group(spark, sf001).collect()}
    decoded = decode_reports.decoded_log(spark, sf001, decode_reports._fields(
        decode_reports.PROFILE_SCHEMA, ["group_id", "last_visited"]), "profile-updates")
    log = load(spark, sf001, "profile_log").select("topic", "partition", "offset", "log_time")
    rows = decoded.join(log, ["topic", "partition", "offset"]).collect()
    per: dict = {}
    for r in rows:
        hours = (r.log_time - r.last_visited).total_seconds() / 3600
        per.setdefault(r.group_id, []).append(hours)
    assert set(per) == set(got)
    for g, hs in per.items():
        assert got[g].n_messages == len(hs)
        assert got[g].n_late == sum(1 for h in hs if h > 24)
        assert abs(got[g].max_lateness_hours - max(hs)) < 1e-6


def test_pending_ids_match_brute_force(spark, sf001):
    got = {r.id: r for r in decode_reports.pending_ids_report(spark, sf001).collect()}
    decoded = decode_reports.decode_to_table_rows(spark, sf001).select("partition", "offset", "id", "group_id") \
        .collect()
    live_ids = {r.id for r in table_reports.table_snapshot_scan(spark, sf001).select("id").collect()}
    firsts: dict = {}
    counts: Counter = Counter()
    for r in decoded:
        if r.id is None or r.id in live_ids:
            continue
        counts[r.id] += 1
        if r.id not in firsts or (r.partition, r.offset) < firsts[r.id][:2]:
            firsts[r.id] = (r.partition, r.offset, r.group_id)
    assert set(got) == set(firsts)
    for i, (p, o, g) in firsts.items():
        assert (got[i].first_partition, got[i].first_offset, got[i].group_id, got[i].n_messages) == (p, o, g, counts[i])


def test_snapshot_scan_holds_exactly_the_live_rows(spark, sf001):
    got = Counter((r.id, r.group_id, r.partition_version, r.amount_payed) for r in
                  table_reports.table_snapshot_scan(spark, sf001).collect())
    _, expected = duckdb_rows(sf001, """
        WITH reg AS (SELECT CAST(regexp_extract(partition_spec, 'group_id=([^/]*)', 1) AS INTEGER) AS g,
                            CAST(regexp_extract(partition_spec, 'partition_version=([^/]*)', 1) AS INTEGER) AS v
                     FROM registered_partitions),
             top AS (SELECT g, max(v) AS v FROM reg GROUP BY g)
        SELECT s.id, s.group_id, CAST(s.partition_version AS INTEGER), s.amount_payed
        FROM stored_profiles s JOIN top t ON s.group_id = t.g AND CAST(s.partition_version AS INTEGER) = t.v""")
    assert got == Counter(expected)


def test_changed_payload_rows_are_known_ids_with_new_payloads(spark, sf001):
    out = table_reports.changed_payload_discarded(spark, sf001).collect()
    assert len({(r.id, r.group_id) for r in out}) == len(out)
    assert all(r.n_diff_columns >= 1 for r in out)
    new_ids = {(r.id, r.group_id) for r in table_reports.anti_join_new_rows(spark, sf001).collect()}
    assert not new_ids & {(r.id, r.group_id) for r in out}


def test_quarantine_summary_adds_up_to_the_quarantine(spark, sf001):
    summary = log_reports.quarantine_summary(spark, sf001)
    bad = log_reports.quarantine_bad_messages(spark, sf001)
    per_reason = Counter()
    for r in summary.collect():
        per_reason[(r.topic, r.partition, r.reason)] += r.n_messages
    assert per_reason == Counter((r.topic, r.partition, r.reason) for r in bad.collect())
