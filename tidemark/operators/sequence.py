"""Order-dependent measures over offsets that stay bounded under skew.

Log partitions and groups of identical messages can be very large (one of them may
hold a third of all rows), and offsets can jump far ahead, so nothing here sorts a
whole group in one task. Rows are cut into chunks of similar size by range
partitioning on group and offset: windows run inside a chunk, and only one summary per
group and chunk is combined per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_folder


def in_chunks(df: DataFrame, order: list, chunks: int | None) -> DataFrame:
    """The rows with ``__chunk``, which rises with ``order``; equal rows share a chunk.

    Chunks hold about the same number of rows. They are written to the shared folder:
    range bounds are sampled, so evaluating the partitioning twice would place rows differently.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).withColumn("__chunk", F.spark_partition_id())
    staged = new_folder(df.sparkSession, "chunks")
    placed.write.parquet(staged)
    return df.sparkSession.read.schema(placed.schema).parquet(staged)


def rank_by_offset(df: DataFrame, group: list[str], offset: str = "offset",
                   chunks: int | None = None, rank: str = "rank", first: str | None = None) -> DataFrame:
    """Add the 1-based rank of each row within ``group`` by ``offset``.

    Offsets must be unique within a group. The rank is the number of rows in
    earlier chunks of the group plus the row number inside the row's own chunk;
    rows are only ever joined on (group, chunk), so a huge group is spread over
    many tasks. With ``first``, also add the group's lowest offset.
    """
    rows = in_chunks(df, [*group, offset], chunks)
    sizes = rows.groupBy(*group, "__chunk").agg(F.count(F.lit(1)).alias("__n"), F.min(offset).alias("__lo"))
    before = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    extra = [F.min("__lo").over(whole).alias(first)] if first else []
    prefix = sizes.select(*group, "__chunk",
                          F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"), *extra)
    inside = Window.partitionBy(*group, "__chunk").orderBy(offset)
    ranked = rows.withColumn("__local", F.row_number().over(inside))
    joined = ranked.join(prefix, [*group, "__chunk"], "inner")
    return joined.withColumn(rank, F.col("__before") + F.col("__local")).drop("__chunk", "__local", "__before")


def offset_gaps(df: DataFrame, group: list[str], offset: str = "offset",
                chunks: int | None = None) -> DataFrame:
    """Holes between consecutive present offsets of each group.

    Returns one row per group: first and last offset, message count, number of
    maximal runs of missing offsets, missing offsets in total and the longest run.
    """
    rows = in_chunks(df.select(*group, offset), [*group, offset], chunks)
    inside = Window.partitionBy(*group, "__chunk").orderBy(offset)
    local = rows.withColumn("__gap", F.col(offset) - F.lag(offset).over(inside) - 1)
    per_chunk = local.groupBy(*group, "__chunk").agg(
        F.min(offset).alias("lo"), F.max(offset).alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("__gap") > 0).alias("gaps"),
        F.coalesce(F.max(F.when(F.col("__gap") > 0, F.col("__gap"))), F.lit(0)).alias("widest"),
    )
    between = Window.partitionBy(*group).orderBy("__chunk")
    edges = per_chunk.withColumn("__edge", F.col("lo") - F.lag("hi").over(between) - 1)
    return edges.groupBy(*group).agg(
        F.min("lo").alias("first_offset"),
        F.max("hi").alias("last_offset"),
        F.sum("n").cast("long").alias("n_messages"),
        (F.sum("gaps") + F.count_if(F.col("__edge") > 0)).cast("long").alias("n_gaps"),
        F.greatest(F.max("widest"), F.coalesce(F.max(F.when(F.col("__edge") > 0, F.col("__edge"))), F.lit(0)))
        .cast("long").alias("largest_gap"),
    ).withColumn("n_missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages"))


def global_positions(df: DataFrame, order: list, out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total order, without a single-task sort.

    Rows are range-partitioned on ``order`` and sorted within each partition; the
    row id Spark assigns then encodes (partition, index in partition). Per-partition
    counts (one row per partition) give each partition's starting position. The
    tagged rows are written to the shared folder first: range bounds are sampled, so
    evaluating the partitioning twice would place rows differently.
    Rows tied on ``order`` get consecutive positions in any order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("__rid", F.monotonically_increasing_id()) \
        .withColumn("__part", F.shiftright(F.col("__rid"), 33)) \
        .withColumn("__local", F.col("__rid").bitwiseAND(F.lit((1 << 33) - 1)))
    staged = new_folder(spark, "positions")
    tagged.write.parquet(staged)
    tagged = spark.read.schema(tagged.schema).parquet(staged)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    # ``starts`` has one row per range partition (n rows), so broadcasting it is bounded.
    return tagged.join(F.broadcast(starts), "__part") \
        .withColumn(out, (F.col("__start") + F.col("__local") + 1).cast("long")) \
        .drop("__rid", "__part", "__local", "__start")
