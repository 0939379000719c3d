"""Joins of the large log against small per-partition frames.

Frames keyed by log partition (ranges, positions) hold one row per partition and
consumer group, so they are broadcast after their size is checked; the log is
never shuffled by partition, which would put a hot partition in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_folder

MAX_BROADCAST_ROWS = 1_000_000
#: Above every offset: the upper bound of a range that ends with the log.
LOG_END = 2**63 - 1


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _edges_up_to(edges: Column, offset: Column) -> Column:
    """How many of the rising ``edges`` are not above ``offset``, by bisection."""
    def step(found: Column, power: Column) -> Column:
        further = found + F.call_function("shiftleft", F.lit(1), power)
        return F.when((further <= F.size(edges)) & (F.get(edges, further - 1) <= offset), further).otherwise(found)

    powers = F.sequence(F.floor(F.log2(F.size(edges))).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(powers, F.lit(0), step)


def messages_before(log: DataFrame, edges: DataFrame) -> DataFrame:
    """``topic, partition, edge, before``: for every distinct edge, the messages of its partition with a lower offset.

    Each message is counted once, in the stretch between two neighbouring edges, however many
    ranges cover it; running sums over the stretches give the result.
    """
    per_partition = edges.groupBy("topic", "partition").agg(F.array_sort(F.collect_set("edge")).alias("edges"))
    stretch = _edges_up_to(F.col("edges"), F.col("offset")).alias("stretch")
    counts = (log.select("topic", "partition", "offset").join(F.broadcast(per_partition), ["topic", "partition"])
              .select("topic", "partition", stretch).groupBy("topic", "partition", "stretch").agg(F.count(F.lit(1)).alias("n")))
    placed = per_partition.select("topic", "partition", F.posexplode("edges").alias("stretch", "edge"))
    so_far = Window.partitionBy("topic", "partition").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(counts, ["topic", "partition", "stretch"], "left")
            .select("topic", "partition", "edge", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before")))


def count_in_ranges(log: DataFrame, frame: DataFrame, lower: str, upper: str | None = None, out: str = "n_messages",
                    max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add to ``frame`` the number of log messages of its partition within its range.

    A message counts when ``frame[lower] <= offset`` (and ``offset < frame[upper]``). The log is
    read once for every ``max_rows`` ranges, whose bounds are broadcast, and never shuffled.
    """
    high = F.col(upper) if upper else F.lit(LOG_END)
    path = new_folder(frame.sparkSession, "ranges")
    frame.withColumn("__low", F.col(lower)).withColumn("__high", F.greatest(F.col(lower), high)).write.parquet(path)
    ranges = frame.sparkSession.read.parquet(path)
    blocks = -(-ranges.count() // max_rows) or 1
    parts = []
    for block in range(blocks):
        own = ranges.filter(F.pmod(F.xxhash64("topic", "partition", "__low", "__high"), F.lit(blocks)) == block) if blocks > 1 else ranges
        edges = own.select("topic", "partition", F.explode(F.array("__low", "__high")).alias("edge"))
        before = messages_before(log, edges)
        low, top = (before.select("topic", "partition", F.col("edge").alias(edge), F.col("before").alias(f"{edge}_before"))
                    for edge in ("__low", "__high"))
        parts.append(own.join(low, ["topic", "partition", "__low"]).join(top, ["topic", "partition", "__high"])
                     .select(*(own[c] for c in frame.columns), (F.col("__high_before") - F.col("__low_before")).cast("long").alias(out)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
