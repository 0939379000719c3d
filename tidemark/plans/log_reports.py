"""Reports over the raw message log: framing, schema use, retries, volume and gaps.

Each function takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected except the (small) schema registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import framing
from tidemark.operators.decode import LOG_COLUMNS, decode_messages
from tidemark.operators.offsets import latest_commits
from tidemark.operators.sequence import offset_gaps, rank_by_offset
from tidemark.plans.profiles import PROFILE_LOADER
from tidemark.session import new_folder
from tidemark.sources.log import declared_partitions, log_bounds, scan_ranges
from tidemark.sources.registry import SchemaRegistry
from tidemark.sources.tables import load
from pyspark.sql import types as T


def split_frame(spark: SparkSession, data: str) -> DataFrame:
    """Magic byte, schema id and body length of every non-null message value."""
    log = load(spark, data, "profile_log")
    return log.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset",
        framing.magic_byte("value").alias("magic"),
        framing.schema_id("value").alias("schema_id"),
        framing.body_length("value").alias("body_length"),
    )


def quarantine(log: DataFrame, registry: SchemaRegistry, folder: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, each with its first defect.

    With ``folder``, the quarantined messages are also written there, bytes intact,
    and the result is read back from that folder.
    """
    checked = decode_messages(log, registry, T.StructType([]), keep=LOG_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason", "schema_id")
    if folder is None:
        return bad
    bad.write.mode("append").parquet(folder)
    return log.sparkSession.read.parquet(folder)


def quarantine_bad_messages(spark: SparkSession, data: str) -> DataFrame:
    """Set aside every message that cannot be decoded, with one reason each."""
    log = load(spark, data, "profile_log")
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    kept = quarantine(log, registry, new_folder(spark, "quarantine"))
    return kept.select("topic", "partition", "offset", "reason",
                       F.when(F.col("reason").isin(framing.NULL_VALUE, framing.TOO_SHORT), F.lit(None))
                       .otherwise(F.col("schema_id")).cast("int").alias("schema_id"))


def schema_usage(spark: SparkSession, data: str) -> DataFrame:
    """Which writer schema ids appear on which partitions, and when."""
    log = load(spark, data, "profile_log")
    ids = [r.schema_id for r in load(spark, data, "schema_registry").select("schema_id").collect()]
    framed = log.where((F.length("value") >= framing.HEADER_BYTES) & (framing.magic_byte("value") == 0))
    return framed.groupBy("topic", "partition", framing.schema_id("value").alias("schema_id")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("log_time").alias("first_log_time"), F.max("log_time").alias("last_log_time"),
    ).withColumn("registered", F.col("schema_id").isin(ids))


def duplicate_messages_report(spark: SparkSession, data: str) -> DataFrame:
    """Producer retries: messages repeating the key and value bytes of an earlier one.

    Copies are grouped within a partition by a SHA-256 fingerprint of the key
    bytes (a null key is its own value) and of the value bytes, so the log is
    read once and only 64-byte fingerprints are shuffled. Only messages whose
    fingerprint occurs again are ranked, in chunks of bounded size, so even a group
    of copies holding a third of the log is spread over many tasks.
    """
    log = load(spark, data, "profile_log").where(F.col("value").isNotNull())
    key = F.coalesce(F.concat(F.lit(b"\x01"), F.col("key")), F.lit(b"\x00"))
    prints = log.select("topic", "partition", "offset",
                        F.unhex(F.sha2(key, 256)).alias("__key"), F.unhex(F.sha2(F.col("value"), 256)).alias("__value"))
    stage = new_folder(spark, "fingerprints")
    prints.write.parquet(stage)
    staged = spark.read.parquet(stage)
    same = ["topic", "partition", "__key", "__value"]
    repeated = staged.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ranked = rank_by_offset(staged.join(repeated, same, "left_semi"), same, first="first_offset")
    return ranked.where(F.col("rank") > 1).select(
        "topic", "partition", "offset", "first_offset", (F.col("rank") - 1).alias("copies_before"))


def hourly_log_volume(spark: SparkSession, data: str) -> DataFrame:
    """Messages, bytes, tombstones and active partitions per topic and UTC hour."""
    log = load(spark, data, "profile_log")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("log_time") / 3600) * 3600).alias("hour")
    return log.groupBy("topic", hour).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.coalesce(F.length("value"), F.lit(0))), F.lit(0)).cast("long").alias("n_bytes"),
        F.count_if(F.col("value").isNull()).alias("n_tombstones"),
        F.count_distinct("partition").alias("n_partitions"),
    )


def offset_gap_report(spark: SparkSession, data: str) -> DataFrame:
    """Holes in the offset sequence of each log partition."""
    log = load(spark, data, "profile_log")
    return offset_gaps(log, ["topic", "partition"]).select(
        "topic", "partition", "first_offset", "last_offset", "n_messages", "n_gaps", "n_missing", "largest_gap")


def partition_inventory(spark: SparkSession, data: str) -> DataFrame:
    """Declared partitions next to the partitions that hold messages."""
    log = load(spark, data, "profile_log")
    declared = declared_partitions(load(spark, data, "log_partitions")).withColumn("declared", F.lit(True))
    held = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_tombstones"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("log_end"),
    )
    both = declared.join(held, ["topic", "partition"], "full")
    return both.select(
        "topic", "partition",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("n_tombstones", F.lit(0)).cast("long").alias("n_tombstones"),
        F.col("first_offset"),
        F.coalesce("log_end", F.lit(0)).cast("long").alias("log_end"),
    )


def approx_value_size_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Approximate p50, p90 and p99 of message sizes per topic, and the exact maximum."""
    log = load(spark, data, "profile_log").where(F.col("value").isNotNull())
    size = F.length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], 10000)
    return log.groupBy("topic").agg(q.alias("q"), F.max(size).alias("max_bytes")).select(
        "topic",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        F.col("max_bytes").cast("double").alias("max_bytes"),
    )


def log_range_scan(spark: SparkSession, data: str) -> DataFrame:
    """Every message from the loader's committed position to the log end, unchanged."""
    log = load(spark, data, "profile_log")
    commits = latest_commits(load(spark, data, "offset_commits").where(F.col("consumer_group") == PROFILE_LOADER))
    bounds = log_bounds(log)
    ranges = commits.join(bounds, ["topic", "partition"], "left").select(
        "topic", "partition", F.col("next_offset").alias("from_offset"),
        F.coalesce("log_end", F.lit(0).cast("long")).alias("until_offset"))
    return scan_ranges(log, ranges).select(*LOG_COLUMNS)


def quarantine_summary(spark: SparkSession, data: str) -> DataFrame:
    """Messages that cannot be decoded, per topic, partition, UTC day and reason.

    A rising count of one reason on one partition points at a damaged producer
    before the damage shows up as missing rows in the table.
    """
    log = load(spark, data, "profile_log")
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    bad = quarantine(log, registry)
    day = F.timestamp_seconds(F.floor(F.unix_seconds("log_time") / 86400) * 86400).alias("day")
    return bad.groupBy("topic", "partition", day, "reason").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
