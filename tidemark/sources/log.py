"""The message log as a DataFrame, and reads of offset ranges from it.

A *log frame* has the columns ``topic, partition, offset, key, value, log_time``,
one row per stored message; ``(topic, partition, offset)`` identifies a message.
It can come from a Parquet copy of the log or from the Kafka source
(``tidemark.sources.kafka``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small

LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "log_time"]
RANGE_SCHEMA = "topic string, partition int, from_offset long, until_offset long"


def log_bounds(log: DataFrame, topic: str | None = None) -> DataFrame:
    """Per ``(topic, partition)``: first offset, log end (max + 1) and message count.

    Only the three key columns are read, and the aggregate is combined map-side,
    so a hot partition costs no more than any other.
    """
    rows = log.select("topic", "partition", "offset")
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("log_end"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def declared_partitions(log_partitions: DataFrame, topic: str | None = None) -> DataFrame:
    """Distinct declared ``(topic, partition)`` pairs, optionally of one topic."""
    rows = log_partitions.select("topic", "partition")
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    return rows.distinct()


def require_topic(log_partitions: DataFrame, topic: str) -> None:
    """Fail when ``topic`` has no declared partition."""
    if not log_partitions.where(F.col("topic") == topic).limit(1).collect():
        raise ValueError(f"unknown topic {topic!r}")


def scan_ranges(log: DataFrame, ranges: DataFrame | list) -> DataFrame:
    """Messages with ``from_offset <= offset < until_offset`` of their partition.

    ``ranges`` holds ``topic, partition, from_offset, until_offset``. The log is joined
    with the ranges, broadcast after a size check. The topics and the lowest and highest
    offset of all ranges are also a plain predicate, which Parquet applies to row groups.
    """
    if not isinstance(ranges, DataFrame):
        rows = [(r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in ranges]
        ranges = log.sparkSession.createDataFrame(rows, RANGE_SCHEMA)
    live = ranges.select("topic", "partition", "from_offset", "until_offset").where("until_offset > from_offset")
    span = live.agg(F.collect_set("topic").alias("topics"), F.min("from_offset").alias("low"), F.max("until_offset").alias("high")).first()
    if not span.topics:
        return log.where(F.lit(False))
    r = live.alias("r")
    m = log.where(F.col("topic").isin(span.topics) & (F.col("offset") >= span.low) & (F.col("offset") < span.high)).alias("m")
    cond = ((F.col("m.topic") == F.col("r.topic")) & (F.col("m.partition") == F.col("r.partition"))
            & (F.col("m.offset") >= F.col("r.from_offset")) & (F.col("m.offset") < F.col("r.until_offset")))
    return m.join(broadcast_if_small(r), cond, "left_semi")
