"""Consumer positions and offset-range planning over the log table.

Offset ranges and positions are per log partition, so they are small; the log
itself is only ever aggregated (bounds) or filtered by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import count_in_ranges
from tidemark.operators.offsets import (
    EARLIEST, LATEST, OffsetLog, latest_commits, partition_bounds, plan_from_requests, plan_ranges,
    resolve_position,
)
from tidemark.plans.profiles import PROFILE_AUDIT, PROFILE_LOADER, PROFILE_TOPIC, SHIPPED_CAP
from tidemark.session import new_folder
from tidemark.sources.log import declared_partitions, log_bounds, scan_ranges
from tidemark.sources.log_index import LogIndex
from tidemark.sources.tables import load

RANGE_COLUMNS = ["topic", "partition", "from_offset", "until_offset", "log_end"]


def _plan(spark: SparkSession, data: str, group: str, reset: str, cap: int | None,
          commits: DataFrame | None = None, index: LogIndex | None = None) -> DataFrame:
    return plan_ranges(
        load(spark, data, "profile_log"), load(spark, data, "log_partitions"),
        commits if commits is not None else load(spark, data, "offset_commits"),
        group, PROFILE_TOPIC, reset, cap, index=index,
    )


def _frozen(spark: SparkSession, planned: DataFrame) -> DataFrame:
    """Planned ranges held on the driver (one row per partition), so later commits cannot change them."""
    return spark.createDataFrame(planned.collect(), planned.schema)


def plan_offset_ranges(spark: SparkSession, data: str) -> DataFrame:
    """Unread slice of every declared profile partition for the loader (reset earliest)."""
    return _plan(spark, data, PROFILE_LOADER, EARLIEST, None).select(*RANGE_COLUMNS)


def plan_offset_ranges_latest(spark: SparkSession, data: str) -> DataFrame:
    """Unread slices of the audit group with reset latest; reset partitions are committed at the end.

    Partitions without a usable commit start at the log end and read nothing; their
    log end is committed so the next run does not reset again.
    """
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), load(spark, data, "offset_commits"))
    planned = _frozen(spark, _plan(spark, data, PROFILE_AUDIT, LATEST, None, offsets.history()))
    reset = planned.where(F.col("committed").isNull() | (F.col("from_offset") != F.col("committed")))
    offsets.commit(PROFILE_AUDIT, reset.select("topic", "partition", "until_offset"))
    return planned.select(*RANGE_COLUMNS)


def cap_offset_ranges(spark: SparkSession, data: str) -> DataFrame:
    """The loader's ranges capped at the shipped 100 offsets per partition."""
    return _plan(spark, data, PROFILE_LOADER, EARLIEST, SHIPPED_CAP).select(*RANGE_COLUMNS, "backlog")


def start_from_offsets(spark: SparkSession, data: str) -> DataFrame:
    """Ranges of every replay request: listed partitions only, from the requested offset.

    Each request's listed partitions are committed for its group at the end of
    the range read; partitions a request does not list keep their positions.
    """
    log = load(spark, data, "profile_log")
    requests = load(spark, data, "replay_requests").select(
        "request_id", "consumer_group", "topic", "partition", "start_offset")
    stage = new_folder(spark, "requests")
    plan_from_requests(log, requests).write.parquet(stage)
    planned = spark.read.parquet(stage)
    counted = count_in_ranges(log, planned, "from_offset", "until_offset")
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), load(spark, data, "offset_commits"))
    offsets.commit_in_order(planned, ["request_id"])
    return counted.select("request_id", "topic", "partition", "from_offset", "until_offset", "n_messages")


def commit_and_resume(spark: SparkSession, data: str) -> DataFrame:
    """Two capped runs: the second starts exactly where the first committed and rereads no log file."""
    index = LogIndex(spark, new_folder(spark, "log-index"))
    offsets = OffsetLog.create(spark, new_folder(spark, "offsets"), load(spark, data, "offset_commits"))
    first = _frozen(spark, _plan(spark, data, PROFILE_LOADER, EARLIEST, SHIPPED_CAP, offsets.history(), index))
    offsets.commit(PROFILE_LOADER, first.select("topic", "partition", "until_offset"))
    second = _plan(spark, data, PROFILE_LOADER, EARLIEST, SHIPPED_CAP, offsets.history(), index)
    return first.select("topic", "partition", F.col("from_offset").alias("from_1"),
                        F.col("until_offset").alias("until_1")) \
        .join(second.select("topic", "partition", F.col("from_offset").alias("from_2"),
                            F.col("until_offset").alias("until_2")), ["topic", "partition"])


def latest_committed_positions(spark: SparkSession, data: str) -> DataFrame:
    """Current position of every group on every partition: the latest commit wins."""
    return latest_commits(load(spark, data, "offset_commits")).select(
        "consumer_group", "topic", "partition", "next_offset", "committed_at", "n_commits")


def batch_message_count(spark: SparkSession, data: str) -> DataFrame:
    """Size of the capped batch per topic, and the backlog the cap leaves."""
    log = load(spark, data, "profile_log")
    planned = _frozen(spark, _plan(spark, data, PROFILE_LOADER, EARLIEST, SHIPPED_CAP))
    inside = scan_ranges(log, planned).groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"))
    sizes = planned.groupBy("topic").agg(
        F.sum(F.col("until_offset") - F.col("from_offset")).cast("long").alias("offset_span"),
        F.sum("backlog").cast("long").alias("backlog"),
        F.count_if(F.col("backlog") > 0).alias("n_capped"),
    )
    return sizes.join(inside, "topic", "left").select(
        "topic", "offset_span", "backlog", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        "n_capped")


def consumer_lag(spark: SparkSession, data: str) -> DataFrame:
    """How far each group is behind on each declared partition of the topics it commits on."""
    log = load(spark, data, "profile_log")
    commits = load(spark, data, "offset_commits")
    latest = latest_commits(commits)
    groups = commits.select("consumer_group", "topic").distinct()
    declared = declared_partitions(load(spark, data, "log_partitions"))
    bounds = partition_bounds(log, declared)
    rows = groups.join(bounds, "topic").join(
        latest.select("consumer_group", "topic", "partition", "next_offset"),
        ["consumer_group", "topic", "partition"], "left")
    positions = rows.select(
        "consumer_group", "topic", "partition", "log_end",
        resolve_position(F.col("next_offset"), F.col("first_offset"), F.col("log_end"), EARLIEST).alias("position"),
    )
    counted = count_in_ranges(log, positions, "position", out="lag_messages")
    lag = F.col("log_end") - F.col("position")
    return counted.select(
        "consumer_group", "topic", "partition", "position", "log_end",
        lag.alias("lag_offsets"), "lag_messages",
    ).withColumn("runs_to_drain", F.expr(f"lag_offsets div {SHIPPED_CAP} + int(lag_offsets % {SHIPPED_CAP} > 0)"))


def out_of_range_positions(spark: SparkSession, data: str) -> DataFrame:
    """Committed positions and replay starts outside the kept log, and where reset sends them."""
    log = load(spark, data, "profile_log")
    bounds = log_bounds(log).select("topic", "partition", "first_offset", "log_end")
    commits = latest_commits(load(spark, data, "offset_commits")).select(
        F.lit("commit").alias("source"), F.lit(None).cast("long").alias("request_id"),
        "consumer_group", "topic", "partition", F.col("next_offset").alias("requested"))
    replays = load(spark, data, "replay_requests").select(
        F.lit("replay").alias("source"), "request_id", "consumer_group", "topic", "partition",
        F.col("start_offset").alias("requested"))
    candidates = commits.unionByName(replays).join(bounds, ["topic", "partition"], "left").select(
        "source", "request_id", "consumer_group", "topic", "partition", "requested",
        F.coalesce("first_offset", F.lit(0).cast("long")).alias("first_offset"),
        F.coalesce("log_end", F.lit(0).cast("long")).alias("log_end"))
    outside = (F.col("requested") < F.col("first_offset")) | (F.col("requested") > F.col("log_end"))
    return candidates.where(outside).withColumn("resolved", F.col("first_offset"))
