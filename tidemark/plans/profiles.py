"""The profile ingestion domain: topics, groups, table layout and shared inputs.

These are the shipped settings of the profile loader: topic ``profile-updates``
decoded into a table partitioned by ``group_id`` with identity ``id``, sorted by
``id`` with one file per partition version, and a cap of 100 offsets per log
partition per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.partitions import VERSION, live_rows, parse_specs
from tidemark.session import new_folder, unique_name
from tidemark.sinks.versioned_table import TableSpec, VersionedTable
from tidemark.sources.tables import load

PROFILE_TOPIC = "profile-updates"
ACCOUNT_TOPIC = "account-events"
BACKFILL_TOPIC = "profile-backfill"
PROFILE_LOADER = "profile-loader"
PROFILE_AUDIT = "profile-audit"
ACCOUNT_LOADER = "account-loader"
SHIPPED_CAP = 100

# The profile table in table order; the partition column group_id comes last.
PERSON = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "surname", "email")])
PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("has_account", T.BooleanType()),
    T.StructField("match_precision_float", T.FloatType()),
    T.StructField("match_precision_double", T.DoubleType()),
    T.StructField("account_level", T.IntegerType()),
    T.StructField("last_visited", T.TimestampType()),
    T.StructField("amount_payed", T.DecimalType(8, 2)),
    T.StructField("registration_date", T.DateType()),
    T.StructField("fingertips", T.BinaryType()),
    T.StructField("friends_ids", T.ArrayType(T.LongType())),
    T.StructField("preferences", T.MapType(T.StringType(), T.StringType())),
    T.StructField("personal_record", PERSON),
    T.StructField("country_code", T.StringType()),
    T.StructField("group_id", T.IntegerType()),
])
PROFILE_KEYS = ["group_id"]
PROFILE_IDENTITY = ["id"]

# Fields of the account event schema; method is a union of two payment records.
CARD = T.StructType([T.StructField("last4", T.StringType()), T.StructField("network", T.StringType())])
BANK = T.StructType([T.StructField("iban_masked", T.StringType()), T.StructField("reference", T.StringType())])
ACCOUNT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("method", T.StructType([T.StructField("member0", CARD), T.StructField("member1", BANK)])),
    T.StructField("note", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("scores", T.ArrayType(T.FloatType())),
])

# Where a batch row was read from; the lowest position survives deduplication.
BATCH_ORDER = ["src_partition", "src_offset"]
# Copies read from the same position are told apart by their group, null first.
SURVIVOR_ORDER = BATCH_ORDER + ["group_id"]
LOG_ORDER = ["partition", "offset"]


def profile_table_spec(spark: SparkSession, label: str = "profiles") -> TableSpec:
    """A fresh profile table in the shared work folder."""
    return TableSpec(
        name=unique_name(label),
        location=new_folder(spark, label),
        schema=PROFILE_SCHEMA,
        key_columns=PROFILE_KEYS,
        identity=PROFILE_IDENTITY,
        sort_columns=["id"],
        files_per_partition=1,
    )


def registered_groups(spark: SparkSession, data: str) -> DataFrame:
    """Registered ``(group_id, partition_version)`` rows of the stored profile table."""
    return parse_specs(load(spark, data, "registered_partitions"), T.StructType([PROFILE_SCHEMA["group_id"]]))


def live_profiles(spark: SparkSession, data: str) -> DataFrame:
    """The live profile rows as stored: highest registered version per group."""
    stored = load(spark, data, "stored_profiles")
    return live_rows(stored, registered_groups(spark, data), PROFILE_KEYS)


def restore_profiles(spark: SparkSession, data: str, label: str = "profiles") -> VersionedTable:
    """Lay the stored profile table out in the work folder and register its versions."""
    return VersionedTable.restore(
        spark, profile_table_spec(spark, label),
        load(spark, data, "stored_profiles"), load(spark, data, "registered_partitions"),
    )


def first_batch(spark: SparkSession, data: str) -> DataFrame:
    """Rows of the decoded batch with the smallest ``batch_id``."""
    batches = load(spark, data, "profile_batches")
    first = batches.agg(F.min("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(first))


def group_report(live: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per live key: version, row count and the exact sum of non-null ids."""
    keys = keys or PROFILE_KEYS
    return live.groupBy(*keys).agg(
        F.max(VERSION).cast("int").alias(VERSION),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.col("id").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)").alias("id_sum"),
    )
