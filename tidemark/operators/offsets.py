"""Planning, capping and committing offset ranges of a consumer group.

A run reads the half-open range ``[from_offset, until_offset)`` of every log
partition it is assigned. ``from_offset`` is the group's committed position when
that position still lies inside the kept log, otherwise the reset point
(``earliest`` = first kept offset, ``latest`` = log end). An optional cap bounds
each range to at most N *offsets*; the rest waits for later runs.

Positions live in an append-only commit history. The latest commit wins (by
``committed_at``, then ``commit_id``), not the largest offset, so a replay can
rewind a group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequence import global_positions
from tidemark.sources.log import declared_partitions, log_bounds, require_topic
from tidemark.sources.log_index import LogIndex

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

EARLIEST = "earliest"
LATEST = "latest"


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per ``(consumer_group, topic, partition)``: the latest commit and the commit count."""
    order = F.struct("committed_at", "commit_id")
    latest = F.max_by(F.struct("next_offset", "committed_at", "commit_id"), order)
    return (
        commits.groupBy("consumer_group", "topic", "partition")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_commits"))
        .select("consumer_group", "topic", "partition",
                F.col("l.next_offset").alias("next_offset"),
                F.col("l.committed_at").alias("committed_at"),
                F.col("l.commit_id").alias("commit_id"),
                "n_commits")
    )


def in_kept_log(offset: Column, first_offset: Column, log_end: Column) -> Column:
    """Whether a position lies within ``[first offset, log end]``."""
    return offset.isNotNull() & (offset >= first_offset) & (offset <= log_end)


def resolve_position(requested: Column, first_offset: Column, log_end: Column, reset: str) -> Column:
    """The requested position when it is in the kept log, else the reset point."""
    if reset not in (EARLIEST, LATEST):
        raise ValueError(f"unknown reset mode {reset!r}")
    fallback = first_offset if reset == EARLIEST else log_end
    return F.when(in_kept_log(requested, first_offset, log_end), requested).otherwise(fallback)


def capped_until(from_offset: Column, log_end: Column, cap: int | None) -> Column:
    """``from + least(end - from, cap)``: never overflows, even for huge offsets."""
    if cap is None:
        return log_end
    return from_offset + F.least(log_end - from_offset, F.lit(int(cap)).cast("long"))


def partition_bounds(log: DataFrame, declared: DataFrame, topic: str | None = None, index: LogIndex | None = None) -> DataFrame:
    """Declared partitions with first offset and log end; both 0 for an empty partition.

    With an ``index`` of the log, only files that it lacks are read.
    """
    bounds = index.bounds(log, topic) if index else log_bounds(log, topic)
    return (
        declared.join(bounds, ["topic", "partition"], "left")
        .select("topic", "partition",
                F.coalesce("first_offset", F.lit(0).cast("long")).alias("first_offset"),
                F.coalesce("log_end", F.lit(0).cast("long")).alias("log_end"),
                F.coalesce("n_messages", F.lit(0).cast("long")).alias("n_messages"))
    )


def plan_ranges(log: DataFrame, log_partitions: DataFrame, commits: DataFrame, group: str, topic: str,
                reset: str = EARLIEST, cap: int | None = None, bounds: DataFrame | None = None,
                index: LogIndex | None = None) -> DataFrame:
    """The unread slice of every declared partition of ``topic`` for ``group``.

    Columns: topic, partition, first_offset, log_end, committed, from_offset,
    until_offset, backlog. An unknown topic raises; an empty partition gives [0, 0).
    ``bounds`` (from ``partition_bounds``) may be passed in when several plans
    share one view of the log; with an ``index``, a plan reads only the log's new files.
    """
    require_topic(log_partitions, topic)
    if bounds is None:
        bounds = partition_bounds(log, declared_partitions(log_partitions, topic), topic, index)
    positions = latest_commits(
        commits.where((F.col("consumer_group") == group) & (F.col("topic") == topic))
    ).select("topic", "partition", F.col("next_offset").alias("committed"))
    planned = bounds.join(positions, ["topic", "partition"], "left")
    start = resolve_position(F.col("committed"), F.col("first_offset"), F.col("log_end"), reset)
    return (
        planned.withColumn("from_offset", start)
        .withColumn("until_offset", capped_until(F.col("from_offset"), F.col("log_end"), cap))
        .withColumn("backlog", F.col("log_end") - F.col("until_offset"))
        .select("topic", "partition", "first_offset", "log_end", "committed",
                "from_offset", "until_offset", "backlog")
    )


def plan_from_requests(log: DataFrame, requests: DataFrame, cap: int | None = None, index: LogIndex | None = None) -> DataFrame:
    """Ranges that start at explicitly requested offsets; only listed partitions appear.

    ``requests`` holds ``topic, partition, start_offset`` (plus any id columns,
    which are kept). A start outside the kept log resets to the first offset.
    """
    topics = [r.topic for r in requests.select("topic").distinct().collect()]
    bounds = index.bounds(log) if index else log_bounds(log.where(F.col("topic").isin(topics)))
    planned = requests.join(bounds, ["topic", "partition"], "left").select(
        requests["*"],
        F.coalesce("first_offset", F.lit(0).cast("long")).alias("first_offset"),
        F.coalesce("log_end", F.lit(0).cast("long")).alias("log_end"),
    )
    start = resolve_position(F.col("start_offset"), F.col("first_offset"), F.col("log_end"), EARLIEST)
    return (
        planned.withColumn("from_offset", start)
        .withColumn("until_offset", capped_until(F.col("from_offset"), F.col("log_end"), cap))
        .withColumn("backlog", F.col("log_end") - F.col("until_offset"))
    )


class OffsetLog:
    """An append-only commit history kept as a Parquet table in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def create(cls, spark: SparkSession, path: str, seed: DataFrame | None = None) -> "OffsetLog":
        """Start a history at ``path``, optionally from existing commit rows."""
        rows = seed.select(*[F.col(f.name).cast(f.dataType) for f in COMMIT_SCHEMA.fields]) if seed is not None \
            else spark.createDataFrame([], COMMIT_SCHEMA)
        rows.write.mode("errorifexists").parquet(path)
        return cls(spark, path)

    def history(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)

    def positions(self) -> DataFrame:
        """The latest commit of every group and partition."""
        return latest_commits(self.history())

    def _next(self) -> tuple[int, datetime]:
        """The highest commit id so far, and a time no earlier than any commit."""
        top = self.history().agg(F.max("commit_id").alias("id"), F.max("committed_at").alias("at")).first()
        now = self.spark.range(1).select(F.current_timestamp().alias("now")).first().now
        return int(top.id or 0), max(now, top.at) if top.at is not None else now

    def commit_in_order(self, ranges: DataFrame, order: list[str]) -> None:
        """Commit the ranges of many groups in one append.

        ``ranges`` holds ``consumer_group, topic, partition, until_offset``; where a group
        has several for a partition, the last by ``order`` is its position afterwards.
        """
        base, at = self._next()
        numbered = global_positions(ranges, [*order, "consumer_group", "topic", "partition"], out="__n")
        numbered.select((F.col("__n") + base).alias("commit_id"), "consumer_group", "topic", "partition",
                        F.col("until_offset").alias("next_offset"), F.lit(at).alias("committed_at")) \
            .write.mode("append").parquet(self.path)

    def commit(self, group: str, ranges: DataFrame | list) -> int:
        """Append one commit per range: ``next_offset = until_offset``.

        New commits get ids above every existing one and a time no earlier than any
        existing commit, so they are the latest. Returns the number of rows appended.
        """
        if isinstance(ranges, DataFrame):
            ranges = [r.asDict() for r in ranges.select("topic", "partition", "until_offset").collect()]
        if not ranges:
            return 0
        base, at = self._next()
        rows = [(base + i + 1, group, r["topic"], int(r["partition"]), int(r["until_offset"]), at)
                for i, r in enumerate(sorted(ranges, key=lambda r: (r["topic"], r["partition"])))]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return len(rows)
