"""Read-only queries over the versioned profile table and one incoming batch.

The live table is the stored rows of the highest registered version of each
group; the batch is the decoded batch with the smallest ``batch_id``. These
queries expose the individual steps of the merge (conform, dedup, classify,
anti join, dirty keys, merged content) without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import merge
from tidemark.operators.partitions import VERSION, live_versions, null_safe_equal
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequence import global_positions
from tidemark.plans.profiles import (
    BATCH_ORDER, PROFILE_IDENTITY, SURVIVOR_ORDER, PROFILE_KEYS, PROFILE_SCHEMA, first_batch, live_profiles, registered_groups,
)
from tidemark.sources.tables import load

KEYS = PROFILE_KEYS
IDENT = PROFILE_IDENTITY


def _batch_unique(spark: SparkSession, data: str) -> DataFrame:
    """The first batch deduplicated by id, keeping its read position columns."""
    batch = first_batch(spark, data)
    cols = PROFILE_SCHEMA.fieldNames() + BATCH_ORDER
    return merge.dedup(batch.select(*cols), IDENT, SURVIVOR_ORDER)


def table_snapshot_scan(spark: SparkSession, data: str) -> DataFrame:
    """Every live row with all table columns, the version as an integer."""
    return live_profiles(spark, data).select(*PROFILE_SCHEMA.fieldNames(), F.col(VERSION).cast("int"))


def table_snapshot_filtered(spark: SparkSession, data: str) -> DataFrame:
    """Live rows of group 7 paying over 100.00, ranked by id then amount.

    The filter is a partition predicate on group_id and a pushed-down value
    predicate; the rank is a global sort, as a reader checking a load would do.
    """
    live = live_profiles(spark, data).where((F.col("group_id") == 7) & (F.col("amount_payed") > 100))
    ranked = global_positions(live.select("id", "group_id", F.col(VERSION).cast("int").alias(VERSION),
                                          "amount_payed"),
                              [F.col("id").asc_nulls_first(), F.col("amount_payed").asc()])
    return ranked.select("pos", "id", "group_id", VERSION, "amount_payed")


def live_table_summary(spark: SparkSession, data: str) -> DataFrame:
    """Per live group: version, size, identities, id and amount sums, last-visit range."""
    live = live_profiles(spark, data)
    return live.groupBy("group_id").agg(
        F.max(VERSION).cast("int").alias(VERSION),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("n_null_ids"),
        F.coalesce(F.sum(F.col("id").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("id_sum"),
        F.coalesce(F.sum(F.col("amount_payed").cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)")
        .alias("amount_sum"),
        F.min("last_visited").alias("min_last_visited"),
        F.max("last_visited").alias("max_last_visited"),
    )


def ids_in_several_groups(spark: SparkSession, data: str) -> DataFrame:
    """Ids that live in more than one group, with the groups in ascending order, null last."""
    pairs = live_profiles(spark, data).where(F.col("id").isNotNull()).select("id", "group_id").distinct()
    grouped = pairs.groupBy("id").agg(F.collect_list(F.struct("group_id")).alias("g"))
    groups = F.array_sort(F.transform("g", lambda s: s["group_id"]))
    return grouped.select("id", F.size("g").cast("int").alias("n_groups"), groups.alias("groups")) \
        .where(F.col("n_groups") > 1)


def superseded_versions(spark: SparkSession, data: str) -> DataFrame:
    """Stored version folders that are not live, with their status and size."""
    stored = load(spark, data, "stored_profiles").select("group_id", F.col(VERSION).cast("int").alias(VERSION))
    folders = stored.groupBy("group_id", VERSION).agg(F.count(F.lit(1)).alias("n_rows"))
    reg = registered_groups(spark, data)
    top = live_versions(reg, KEYS)
    flagged = reg.select("group_id", VERSION).distinct().withColumn("registered", F.lit(True))
    a = folders.join(top, null_safe_equal(folders, top, KEYS), "left") \
        .select(folders["*"], top["live_version"])
    b = a.join(flagged, null_safe_equal(a, flagged, KEYS) & (a[VERSION] == flagged[VERSION]), "left") \
        .select(a["*"], F.coalesce(flagged["registered"], F.lit(False)).alias("registered"))
    status = (F.when(F.col("live_version").isNull(), "orphan")
              .when(F.col("registered"), "registered_lower")
              .when(F.col(VERSION) < F.col("live_version"), "superseded")
              .otherwise("leftover"))
    return b.where(F.col("live_version").isNull() | (F.col(VERSION) != F.col("live_version"))) \
        .select("group_id", VERSION, status.alias("status"), "n_rows")


def conform_to_table(spark: SparkSession, data: str) -> DataFrame:
    """Batch rows with the table's columns in table order; extra columns dropped."""
    table_cols = [f for f in load(spark, data, "stored_profiles").schema.fields if f.name != VERSION]
    return merge.conform(load(spark, data, "profile_batches"), T.StructType(table_cols))


def filter_partition_keys(spark: SparkSession, data: str) -> DataFrame:
    """Batch rows whose group is registered, or null, compared null-safely."""
    keys = registered_groups(spark, data).select("group_id").distinct() \
        .unionByName(spark.range(1).select(F.lit(None).cast("int").alias("group_id"))).distinct()
    rows = load(spark, data, "profile_batches")
    kept = rows.join(broadcast_if_small(keys), null_safe_equal(rows, keys, KEYS), "left_semi")
    return kept.select("batch_id", "src_partition", "src_offset", "id", "group_id")


def dedup_by_identity(spark: SparkSession, data: str) -> DataFrame:
    """One row per (batch, id): the earliest read copy, with the number of copies."""
    rows = load(spark, data, "profile_batches").select(
        "batch_id", "id", "src_partition", "src_offset", "group_id", "amount_payed")
    return merge.dedup(rows, ["batch_id", "id"], SURVIVOR_ORDER, count_column="n_copies")


def touched_partitions(spark: SparkSession, data: str) -> DataFrame:
    """Distinct groups each batch touches after deduplication, with surviving row counts."""
    rows = load(spark, data, "profile_batches").select("batch_id", "id", "group_id", *BATCH_ORDER)
    unique = merge.dedup(rows, ["batch_id", "id"], SURVIVOR_ORDER)
    return merge.touched_keys(unique, ["batch_id", "group_id"])


def classify_partitions(spark: SparkSession, data: str) -> DataFrame:
    """Groups of the first batch labelled new or existing, with live version."""
    touched = first_batch(spark, data).select("group_id").distinct()
    return merge.classify(touched, registered_groups(spark, data), KEYS)


def _new_rows(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    unique = _batch_unique(spark, data)
    live = live_profiles(spark, data)
    return merge.new_rows(unique, live, KEYS, IDENT), live


def anti_join_new_rows(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicated batch rows whose (group, id) the live table lacks."""
    fresh, _ = _new_rows(spark, data)
    return fresh.select("id", "group_id", *BATCH_ORDER)


def dirty_partitions(spark: SparkSession, data: str) -> DataFrame:
    """Groups gaining rows, their live and next versions, new and live row counts."""
    fresh, live = _new_rows(spark, data)
    return merge.dirty_keys(fresh, live, registered_groups(spark, data), KEYS)


def merge_insert_only(spark: SparkSession, data: str) -> DataFrame:
    """Full new content of every dirty group: live rows (which win) plus new rows."""
    fresh, live = _new_rows(spark, data)
    dirty = merge.dirty_keys(fresh, live, registered_groups(spark, data), KEYS)
    content = merge.merged_content(fresh.select(*PROFILE_SCHEMA.fieldNames()),
                                   live.select(*PROFILE_SCHEMA.fieldNames()), dirty, KEYS, origin_column="origin")
    return content.select("id", "group_id", VERSION, "origin", "amount_payed", "last_visited")


def _same(a, b, data_type: T.DataType):
    """Null-safe equality; floats bit-exact, maps as sets of entries."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # Exact hexadecimal rendering: equal text means equal bits (0.0 and -0.0 differ).
        return F.format_string("%a", a.cast("double")).eqNullSafe(F.format_string("%a", b.cast("double")))
    if isinstance(data_type, T.MapType):
        ea = F.array_sort(F.map_entries(a))
        eb = F.array_sort(F.map_entries(b))
        return ea.eqNullSafe(eb)
    return a.eqNullSafe(b)


def changed_payload_discarded(spark: SparkSession, data: str) -> DataFrame:
    """Batch rows dropped because their (group, id) is stored with a different payload."""
    unique = _batch_unique(spark, data).where(F.col("id").isNotNull()).alias("b")
    stored = live_profiles(spark, data)
    fingerprint = merge.row_fingerprint(stored, PROFILE_SCHEMA.fieldNames())
    live = stored.withColumn("__h", fingerprint).dropDuplicates(["group_id", "id", "__h"]).alias("l")
    matched = unique.join(live, null_safe_equal(unique, live, KEYS + IDENT), "inner")
    payload = [f for f in PROFILE_SCHEMA.fields if f.name not in KEYS + IDENT]
    diffs = [F.when(_same(F.col(f"b.{f.name}"), F.col(f"l.{f.name}"), f.dataType), 0).otherwise(1)
             for f in payload]
    n = diffs[0]
    for d in diffs[1:]:
        n = n + d
    per_copy = matched.select(F.col("b.id").alias("id"), F.col("b.group_id").alias("group_id"),
                              F.col("b.src_partition").alias("src_partition"),
                              F.col("b.src_offset").alias("src_offset"), n.cast("int").alias("n_diff"))
    # A row is discarded as changed only when it differs from every stored copy of its identity.
    return per_copy.groupBy("id", "group_id", "src_partition", "src_offset") \
        .agg(F.min("n_diff").alias("n_diff_columns")).where(F.col("n_diff_columns") > 0)


def version_storage_report(spark: SparkSession, data: str) -> DataFrame:
    """Stored rows per group split into live, superseded-or-lower and leftover versions.

    Sizes the storage that cleanup of non-live version folders would free, per group.
    """
    stored = load(spark, data, "stored_profiles").select("group_id", F.col(VERSION).cast("int").alias(VERSION))
    top = live_versions(registered_groups(spark, data), KEYS).select("group_id", "live_version")
    rows = stored.join(top, null_safe_equal(stored, top, KEYS), "left").select(stored["*"], top["live_version"])
    state = (F.when(F.col("live_version").isNull(), "orphan")
             .when(F.col(VERSION) == F.col("live_version"), "live")
             .when(F.col(VERSION) < F.col("live_version"), "older")
             .otherwise("leftover"))
    counted = rows.groupBy("group_id").agg(
        *[F.count_if(state == s).alias(f"n_{s}") for s in ("live", "older", "leftover", "orphan")],
        F.count_distinct(VERSION).cast("int").alias("n_versions"),
    )
    return counted.select("group_id", "n_versions", "n_live", "n_older", "n_leftover", "n_orphan")
