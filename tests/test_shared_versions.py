"""Versions that share rows hold what whole versions hold, and cost less to write."""

from __future__ import annotations

from tests.test_versioned_table import batch, new_table, rows
from tidemark.operators.partitions import VERSION


def merged(spark, table, n):
    """Merge ``n`` batches of ten rows, of which two are stored already, into groups 1 and null."""
    return [table.save(batch(spark, rows([(i, g) for i in range(8 * k, 8 * k + 10) for g in [1 if i % 2 else None]])), order=["pos"])
            for k in range(n)]


def test_many_small_batches_do_not_rewrite_a_key_each_time(spark):
    whole, shared = new_table(spark), new_table(spark).share_versions()
    n_whole, n_shared = (sum(r.rows_written for r in merged(spark, t, 12)) for t in (whole, shared))
    assert {(i, g) for i, g, _ in live_or_null(shared)} == {(i, g) for i, g, _ in live_or_null(whole)}
    assert shared.live_versions() == whole.live_versions() == {(1,): 12, (None,): 12}
    assert shared.live().count() == 98
    assert {r[VERSION] for r in shared.registrations()} == {8, 12}
    assert n_shared < n_whole / 2


def live_or_null(table):
    return [(r.id, r.group_id, r[VERSION]) for r in table.live().collect()]


def test_a_crash_before_old_versions_are_unregistered_shows_no_row_twice(spark):
    table = new_table(spark).share_versions()
    merged(spark, table, 3)
    before = table.registrations()
    merged(spark, table, 4)
    table.register([r for r in before if r not in table.registrations()])
    assert table.live().count() == 34
    table.repair()
    assert {r[VERSION] for r in table.registrations()} == {4}


def test_a_stored_table_can_go_on_with_shared_versions(spark):
    table = new_table(spark)
    for i in range(5):
        table.save(batch(spark, rows([(i, 1)])), order=["pos"])
    table.register([{"group_id": 1, VERSION: 4}])          # an interrupted swap
    table.share_versions()
    for i in range(5, 9):
        table.save(batch(spark, rows([(i, 1), (0, 1)])), order=["pos"])
        assert sorted(r.id for r in table.live().collect()) == list(range(i + 1))
    assert table.live_versions() == {(1,): 9}
