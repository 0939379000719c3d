"""Decoding queries: typed message columns, schema drift, republishing, and
measures that need decoded fields (lateness, distinct identities, pending ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.decode import decode_messages, valid_rows
from tidemark.operators.encode import encodable, encode_messages
from tidemark.plans.profiles import (
    ACCOUNT_SCHEMA, PROFILE_SCHEMA, PROFILE_TOPIC, live_profiles,
)
from tidemark.session import new_folder
from tidemark.sources.registry import SchemaRegistry
from tidemark.sources.tables import load

ID = ["topic", "partition", "offset"]


def _fields(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType([schema[n] for n in names])


def decoded_log(spark: SparkSession, data: str, target: T.StructType, topic: str | None = None) -> DataFrame:
    """Valid messages of the log (optionally one topic) decoded onto ``target``."""
    log = load(spark, data, "profile_log")
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    return valid_rows(decode_messages(log, registry, target))


def decode_messages_query(spark: SparkSession, data: str) -> DataFrame:
    """Numbers, booleans, enum symbols and fixed bytes of valid profile messages."""
    names = ["id", "has_account", "group_id", "match_precision_float", "match_precision_double",
             "account_level", "fingertips", "country_code"]
    return decoded_log(spark, data, _fields(PROFILE_SCHEMA, names), PROFILE_TOPIC).select(*ID, "schema_id", *names)


def decode_logical_types(spark: SparkSession, data: str) -> DataFrame:
    """Timestamps (milli and micro), byte decimals and int-as-date of valid messages of both topics."""
    target = T.StructType(list(_fields(PROFILE_SCHEMA, ["last_visited", "amount_payed", "registration_date"]).fields)
                          + list(_fields(ACCOUNT_SCHEMA, ["occurred_at", "amount"]).fields))
    return decoded_log(spark, data, target).select(*ID, *target.fieldNames())


def decode_collections(spark: SparkSession, data: str) -> DataFrame:
    """Arrays and maps of valid messages of both topics."""
    target = T.StructType(list(_fields(PROFILE_SCHEMA, ["friends_ids", "preferences"]).fields)
                          + list(_fields(ACCOUNT_SCHEMA, ["tags", "scores"]).fields))
    return decoded_log(spark, data, target).select(*ID, *target.fieldNames())


def decode_records_unions(spark: SparkSession, data: str) -> DataFrame:
    """Nested records, a union of two records and nullable unions of both topics."""
    target = T.StructType(list(_fields(PROFILE_SCHEMA, ["personal_record"]).fields)
                          + list(_fields(ACCOUNT_SCHEMA, ["method", "note"]).fields))
    return decoded_log(spark, data, target).select(*ID, *target.fieldNames())


DRIFT_COLUMNS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("group_id", T.IntegerType()),
    T.StructField("match_precision_float", T.FloatType()), T.StructField("account_level", T.IntegerType()),
    T.StructField("segment", T.StringType()), T.StructField("country_code", T.StringType()),
])


def decode_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """Decode a slice written under several schemas onto the schema of its first message.

    The batch schema is the writer schema of the valid message with the lowest
    (partition, offset); columns it lacks are null in every row, and writer fields
    it lacks are dropped. The slice is decoded once and staged, since finding the
    first message and projecting every row both read it.
    """
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    stage = new_folder(spark, "drift")
    decoded_log(spark, data, DRIFT_COLUMNS, PROFILE_TOPIC).write.parquet(stage)
    decoded = spark.read.parquet(stage)
    first = decoded.agg(F.min_by("schema_id", F.struct("partition", "offset"))).first()[0]
    batch_fields = {n.lower() for n in registry.field_names(first)} if first is not None else set()
    cols = [(F.col(f.name) if f.name in batch_fields else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in DRIFT_COLUMNS.fields]
    return decoded.select(*ID, F.col("schema_id").alias("writer_schema_id"),
                          F.lit(first).cast("int").alias("batch_schema_id"), *cols)


def decode_to_table_rows(spark: SparkSession, data: str) -> DataFrame:
    """Valid profile messages as rows of the profile table, the merge's input."""
    return decoded_log(spark, data, PROFILE_SCHEMA, PROFILE_TOPIC).select(*ID, *PROFILE_SCHEMA.fieldNames())


def late_rows_by_group(spark: SparkSession, data: str) -> DataFrame:
    """How late profile updates arrive per group: log time minus the decoded last visit."""
    target = _fields(PROFILE_SCHEMA, ["group_id", "last_visited"])
    log = load(spark, data, "profile_log").where(F.col("topic") == PROFILE_TOPIC)
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    decoded = valid_rows(decode_messages(log, registry, target, keep=["log_time"]))
    hours = (F.unix_micros("log_time") - F.unix_micros("last_visited")) / F.lit(3_600_000_000.0)
    return decoded.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(hours > 24).alias("n_late"),
        F.max(hours).cast("double").alias("max_lateness_hours"),
    )


# Sketch size: 2^14 registers, about 0.8% relative standard error, 16 KB per group at most.
HLL_LG_K = 14


def approx_distinct_ids_per_group(spark: SparkSession, data: str) -> DataFrame:
    """Estimated distinct ids per group over the whole profile topic.

    A mergeable HLL sketch per group (combined map-side); small groups are
    counted exactly by the sketch's list mode.
    """
    decoded = decoded_log(spark, data, _fields(PROFILE_SCHEMA, ["id", "group_id"]), PROFILE_TOPIC)
    return decoded.groupBy("group_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", HLL_LG_K)).cast("double").alias("approx_ids"))


def pending_ids_report(spark: SparkSession, data: str) -> DataFrame:
    """Ids carried by valid log messages that no live row holds, in any group."""
    decoded = decoded_log(spark, data, _fields(PROFILE_SCHEMA, ["id", "group_id"]), PROFILE_TOPIC) \
        .where(F.col("id").isNotNull())
    per_id = decoded.groupBy("id").agg(
        F.min_by(F.struct("partition", "offset", "group_id"), F.struct("partition", "offset")).alias("f"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    live_ids = live_profiles(spark, data).select("id").where(F.col("id").isNotNull())
    return per_id.join(live_ids, "id", "left_anti").select(
        "id", F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"),
        F.col("f.group_id").alias("group_id"), "n_messages")


REPUBLISH_TOPIC = "profile-republish"
REPUBLISH_SCHEMA_ID = 101


def log_append(spark: SparkSession, data: str) -> DataFrame:
    """Publish the first decoded batch as framed Avro messages on a new log table.

    Rows lacking id or group_id, or holding values writer schema 101 cannot
    represent (a null where it allows none, an unknown enum symbol), go to a
    reject folder. The rest are encoded with
    writer schema 101 and appended to partition 0 of ``profile-republish`` with
    contiguous offsets in ascending (src_partition, src_offset) order.
    """
    from tidemark.plans.profiles import first_batch

    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    batch = first_batch(spark, data)
    writer = registry.schemas[REPUBLISH_SCHEMA_ID]
    ok = F.col("id").isNotNull() & F.col("group_id").isNotNull() & encodable(batch, writer)
    root = new_folder(spark, "republish")
    batch.where(~ok).write.mode("overwrite").parquet(f"{root}/rejects")
    messages = encode_messages(batch.where(ok), writer, REPUBLISH_SCHEMA_ID,
                               REPUBLISH_TOPIC, 0, order=["src_partition", "src_offset"])
    messages.write.mode("overwrite").parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log").select("topic", "partition", "offset", "key", "value")

