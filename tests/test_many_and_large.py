"""Inputs with many partitions, keys or rows, where a plan that only suits small ones breaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.operators.sequence import global_positions
from tidemark.session import new_folder
from tidemark.sinks.versioned_table import rows_with_keys
from tidemark.sources.log import scan_ranges
from tidemark.sources.tables import load
from tidemark.streaming.ingest_stream import log_file_stream, stored_log


def test_positions_are_exact_over_many_shuffled_rows_and_files(spark):
    path = new_folder(spark, "shuffled")
    spark.range(300_000).select(F.xxhash64("id").alias("x")).repartition(7).write.parquet(path)
    placed = global_positions(spark.read.parquet(path), ["x"])
    row = placed.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.count("pos")).first()
    assert tuple(row) == (1, 300_000, 300_000, 300_000)
    ordered = [r.x for r in placed.where("pos <= 1000").orderBy("pos").collect()]
    assert ordered == sorted(ordered)


def test_five_thousand_log_partitions(spark):
    log = spark.range(10_000).select(F.lit("t").alias("topic"), (F.col("id") % 5000).cast("int").alias("partition"),
                                     (F.col("id") / 5000).cast("long").alias("offset"))
    ranges = [{"topic": "t", "partition": p, "from_offset": 1, "until_offset": 2} for p in range(5000)]
    assert scan_ranges(log, ranges).count() == 5000


def test_five_thousand_composite_keys(spark):
    rows = spark.range(6000).select(F.col("id").cast("int").alias("a"), F.when(F.col("id") % 2 == 0, F.lit("even")).alias("b"))
    keys = [{"a": i, "b": "even" if i % 2 == 0 else None} for i in range(5000)]
    assert rows_with_keys(rows, keys, ["a", "b"]).count() == 5000


def test_a_log_is_streamed_whole_from_one_file_or_many(spark, sf001):
    log = load(spark, sf001, "profile_log")
    many = new_folder(spark, "log")
    log.repartition(5).write.parquet(f"{many}/profile_log.parquet")
    expected = log.where("topic = 'profile-updates'").count()
    for folder in (sf001, many):
        counts = []
        stream = log_file_stream(spark, stored_log(folder), "*.parquet", "profile-updates", 2)
        query = (stream.writeStream.foreachBatch(lambda batch, _: counts.append(batch.count()))
                 .option("checkpointLocation", new_folder(spark, "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert sum(counts) == expected
