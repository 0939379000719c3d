"""The log frame from a Kafka broker, for planned offset ranges or as a stream.

Batch reads assign exactly the planned partitions with per-partition starting and
ending offsets, so a run reads its ranges and nothing else. The Kafka connector
must be on the classpath (``spark-sql-kafka``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_options(bootstrap_servers: str, ranges: list[dict], extra: dict | None = None) -> dict:
    """Reader options assigning each range's partition from ``from_offset`` to ``until_offset``."""
    live = [r for r in ranges if r["until_offset"] > r["from_offset"]]
    assign: dict[str, list[int]] = {}
    starting: dict[str, dict[str, int]] = {}
    ending: dict[str, dict[str, int]] = {}
    for r in sorted(live, key=lambda r: (r["topic"], r["partition"])):
        assign.setdefault(r["topic"], []).append(int(r["partition"]))
        starting.setdefault(r["topic"], {})[str(r["partition"])] = int(r["from_offset"])
        ending.setdefault(r["topic"], {})[str(r["partition"])] = int(r["until_offset"])
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps(assign),
        "startingOffsets": json.dumps(starting),
        "endingOffsets": json.dumps(ending),
        "failOnDataLoss": "false",
    }
    options.update(extra or {})
    return options


def as_log_frame(df: DataFrame) -> DataFrame:
    """Kafka source rows as a log frame."""
    return df.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("log_time"))


def read_ranges(spark: SparkSession, bootstrap_servers: str, ranges: list[dict],
                extra: dict | None = None) -> DataFrame:
    """The messages of the planned ranges, read from the broker."""
    return as_log_frame(spark.read.format("kafka").options(**range_options(bootstrap_servers, ranges, extra)).load())


def stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest",
           max_offsets_per_trigger: int | None = None, extra: dict | None = None) -> DataFrame:
    """A streaming log frame of one topic."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return as_log_frame(reader.load())
