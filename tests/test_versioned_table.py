"""The insert-only versioned merge on small tables built here."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.partitions import VERSION
from tidemark.session import new_folder, unique_name
from tidemark.sinks.versioned_table import TableSpec, VersionedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(8, 2)),
                       T.StructField("pos", T.LongType()), T.StructField("group_id", T.IntegerType())])


def new_table(spark, schema=SCHEMA, keys=("group_id",)):
    spec = TableSpec(name=unique_name("t"), location=new_folder(spark, "t"), schema=schema,
                     key_columns=list(keys), identity=["id"], sort_columns=["id"])
    return VersionedTable.create(spark, spec)


def batch(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def live(table):
    return sorted((r.id, r.group_id, r[VERSION]) for r in table.live().collect())


def rows(pairs, amount="100.01"):
    return [(i, Decimal(amount), n, g) for n, (i, g) in enumerate(pairs)]


def test_only_groups_that_gain_rows_move_to_a_new_version(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(40, 8), (41, 8), (70, None)], "7.50")), order=["pos"])
    again = t.save(batch(spark, rows([(70, None), (41, 8)], "9.99")), order=["pos"])
    assert again.written == [] and {r.amount for r in t.live().collect()} == {Decimal("7.50")}
    t.save(batch(spark, rows([(42, 8), (90, 3), (40, 8), (90, 3)])), order=["pos"])
    assert {(r.id, r.group_id, r[VERSION]) for r in t.live().collect()} == {
        (40, 8, 2), (41, 8, 2), (42, 8, 2), (70, None, 1), (90, 3, 1)}
    assert {(r["group_id"], r[VERSION]) for r in t.registrations()} == {(8, 2), (None, 1), (3, 1)}


def test_known_id_with_changed_payload_is_not_an_upsert(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(1, 1)], "1.00")), order=["pos"])
    result = t.save(batch(spark, rows([(1, 1)], "2.00")), order=["pos"])
    assert result.n_new == 0
    assert [r.amount for r in t.live().collect()] == [Decimal("1.00")]


def test_null_ids_and_null_keys_match_on_replay(spark):
    t = new_table(spark)
    b = batch(spark, rows([(None, 1), (7, None), (None, None)]))
    first = t.save(b, order=["pos"])
    assert first.n_new == 2          # the two null ids collapse into one identity
    replay = t.save(b, order=["pos"])
    assert replay.n_new == 0 and replay.written == []


def test_same_id_in_two_groups_across_batches(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(1, 1)])), order=["pos"])
    t.save(batch(spark, rows([(1, 2)])), order=["pos"])
    assert live(t) == [(1, 1, 1), (1, 2, 1)]


def test_highest_registered_version_wins_and_next_write_unregisters_lower(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(1, 1)])), order=["pos"])
    t.write_versions(batch(spark, rows([(1, 1), (2, 1)])).withColumn(VERSION, F.lit(2)))
    t.register([{"group_id": 1, VERSION: 2}])
    assert live(t) == [(1, 1, 2), (2, 1, 2)]
    t.save(batch(spark, rows([(3, 1)])), order=["pos"])
    assert live(t) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert [r[VERSION] for r in t.registrations()] == [3]


def test_retry_after_crash_overwrites_unregistered_version(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(1, 1)])), order=["pos"])
    half = batch(spark, rows([(1, 1), (2, 1), (99, 1)])).withColumn(VERSION, F.lit(2))
    t.write_versions(half)                       # written but never registered
    assert live(t) == [(1, 1, 1)]
    t.save(batch(spark, rows([(2, 1)])), order=["pos"])
    assert live(t) == [(1, 1, 2), (2, 1, 2)]


def test_hostile_string_keys_round_trip_and_match(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("pos", T.LongType()),
                           T.StructField("segment", T.StringType())])
    t = new_table(spark, schema, keys=("segment",))
    # Made-up key values for the test, chosen to break path escaping and type inference.
    values = ["007", "7", "x:y/z", "o'hara", "a=b", "%41", " retail ", "Überkunde", None, ""]
    b = spark.createDataFrame([(i, i, v) for i, v in enumerate(values)], schema)
    t.save(b, order=["pos"])
    got = sorted((r.id, r.segment) for r in t.live().collect())
    expect = sorted((i, None if v == "" else v) for i, v in enumerate(values))
    assert got == expect
    assert t.save(b, order=["pos"]).n_new == 0


def test_files_are_sorted_and_one_per_version(spark):
    t = new_table(spark)
    ids = [5, 3, None, 9, 1, 7]
    t.save(batch(spark, [(i, Decimal("1.00"), n, 1) for n, i in enumerate(ids)]), order=["pos"])
    files = spark.read.schema(t.spec.full_schema).parquet(t.spec.location) \
        .select("id", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")).collect()
    assert len({r.f for r in files}) == 1
    ordered = [r.id for r in sorted(files, key=lambda r: r.i)]
    assert ordered == [None, 1, 3, 5, 7, 9]


def test_empty_batch_is_a_no_op(spark):
    t = new_table(spark)
    result = t.save(spark.createDataFrame([], SCHEMA), order=["pos"])
    assert result.touched == [] and result.written == []
    assert t.registrations() == []


def test_keys_are_written_as_at_most_n_sorted_files(spark):
    schema = SCHEMA
    spec = TableSpec(name=unique_name("t"), location=new_folder(spark, "t"), schema=schema,
                     key_columns=["group_id"], identity=["id"], sort_columns=["id"], files_per_partition=5)
    t = VersionedTable.create(spark, spec)
    hot = [(i, Decimal("1.00"), i, 7) for i in range(45)] + [(100, Decimal("1.00"), 100, 8)]
    t.save(batch(spark, hot), order=["pos"])
    files = spark.read.schema(spec.full_schema).parquet(spec.location) \
        .select("id", "group_id", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")) \
        .collect()
    per_group = {}
    for r in files:
        per_group.setdefault(r.group_id, set()).add(r.f)
    assert len(per_group[8]) == 1
    assert 1 < len(per_group[7]) <= 5
    for f in per_group[7]:
        ids = [r.id for r in sorted((r for r in files if r.f == f), key=lambda r: r.i)]
        assert ids == sorted(ids)
    assert sorted(r.id for r in t.live().collect()) == sorted(i for i, *_ in hot)


def test_version_ten_follows_nine(spark):
    t = new_table(spark)
    t.save(batch(spark, rows([(1, 1)])), order=["pos"])
    t.write_versions(batch(spark, rows([(1, 1)])).withColumn(VERSION, F.lit(9)))
    t.register([{"group_id": 1, VERSION: 9}])
    t.save(batch(spark, rows([(2, 1)])), order=["pos"])
    assert live(t) == [(1, 1, 10), (2, 1, 10)]
    assert [r[VERSION] for r in t.registrations()] == [10]


def test_five_key_columns(spark):
    keys = ["a", "b", "c", "d", "e"]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("pos", T.LongType())]
                          + [T.StructField(k, T.StringType()) for k in keys])
    t = new_table(spark, schema, keys=tuple(keys))
    # Made-up key values for the test.
    data = [(1, 1, "x", None, "7", "007", "a/b"), (2, 2, "x", None, "7", "007", "a/b"),
            (3, 3, "x", "", "7", "7", "a:b"), (4, 4, None, None, None, None, None)]
    b = spark.createDataFrame(data, schema)
    first = t.save(b, order=["pos"])
    assert len(first.written) == 3
    assert t.save(b, order=["pos"]).n_new == 0
    more = spark.createDataFrame([(5, 5, "x", None, "7", "007", "a/b")], schema)
    t.save(more, order=["pos"])
    versions = {tuple(r[k] for k in keys): r[VERSION] for r in t.registrations()}
    assert versions[("x", None, "7", "007", "a/b")] == 2
    assert versions[("x", None, "7", "7", "a:b")] == 1
    assert versions[(None, None, None, None, None)] == 1


def test_many_batches_at_once_do_what_one_save_each_does(spark):
    # Repeats within a batch, across batches and of stored rows; null ids and groups; batch 4 adds nothing.
    batches = {2: [(1, 1), (2, 1), (2, 1), (None, None), (9, 2)], 3: [(2, 1), (3, 1), (2, 2), (None, None), (None, 1)],
               4: [(1, 1), (3, 1)], 7: [(4, None), (5, 3), (1, 1), (0, 1)]}
    frames = {n: batch(spark, rows(own)).withColumn("number", F.lit(n)) for n, own in batches.items()}
    stored = batch(spark, rows([(0, 1), (9, 2)]))
    whole, shared = (lambda table: table), (lambda table: table.share_versions())
    for prepare, rows_per_write in ((whole, 5), (shared, 1000)):
        one_by_one, at_once = new_table(spark), new_table(spark)
        for table in (one_by_one, at_once):
            table.save(stored, order=["pos"])
            prepare(table)
        expected = [(n, one_by_one.save(frame, order=["pos"])) for n, frame in frames.items()]
        found = at_once.save_batches(reduce(lambda a, b: b.unionByName(a), frames.values()), "number", ["pos"], rows_per_write)
        assert [(n, plain(r)) for n, r in found] == [(n, plain(r)) for n, r in expected]
        assert content(at_once.live()) == content(one_by_one.live())
        assert content(at_once.files()) == content(one_by_one.files())
        assert sorted(map(str, at_once.registrations())) == sorted(map(str, one_by_one.registrations()))


def plain(result):
    return result.n_unique, result.n_new, sorted(map(str, result.touched)), sorted(map(str, result.written))


def content(frame):
    return sorted(map(str, frame.collect()))


def test_the_jobs_of_further_batches_are_few(spark):
    def jobs(n, label):
        rows_of = [batch(spark, rows([(100 * k + i, 1) for i in range(3)])).withColumn("number", F.lit(k)) for k in range(n)]
        batches = spark.createDataFrame(reduce(lambda a, b: a.unionByName(b), rows_of).collect(), rows_of[0].schema)
        table = new_table(spark)
        spark.sparkContext.setJobGroup(label, label)
        table.save_batches(batches, "number", order=["pos"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(label))

    assert jobs(6, "six batches") <= jobs(2, "two batches") + 4
