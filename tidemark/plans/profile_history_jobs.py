"""Profiles as the message log states them, newest first or as they stood at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.decode import decode_messages, valid_rows
from tidemark.operators.profile_states import POSITION, deletions, join_as_of, newest_states
from tidemark.plans.profiles import ACCOUNT_SCHEMA, ACCOUNT_TOPIC, PROFILE_SCHEMA, PROFILE_TOPIC
from tidemark.sources.registry import SchemaRegistry
from tidemark.sources.tables import load

STATE_FIELDS = ["id", "group_id", "account_level", "last_visited", "amount_payed", "country_code", "personal_record"]
STATE_SCHEMA = T.StructType([*(PROFILE_SCHEMA[f] for f in STATE_FIELDS), T.StructField("segment", T.StringType())])
EVENT_FIELDS = ["event_id", "account_id", "kind", "occurred_at", "amount"]


def _decoded(spark: SparkSession, data: str, topic: str, schema: T.StructType) -> DataFrame:
    log = load(spark, data, "profile_log").filter(F.col("topic") == topic)
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    return valid_rows(decode_messages(log, registry, schema, keep=POSITION))


def profile_states(spark: SparkSession, data: str) -> DataFrame:
    """Every valid profile message as the state of its id, with its log time and position."""
    states = _decoded(spark, data, PROFILE_TOPIC, STATE_SCHEMA)
    return states.select("id", *POSITION, "group_id", "account_level", "last_visited", "amount_payed", "country_code",
                         F.col("personal_record.email").alias("email"), "segment")


def current_profiles(spark: SparkSession, data: str) -> DataFrame:
    """The newest profile of everyone whom the log doesn't delete last."""
    log = load(spark, data, "profile_log").filter(F.col("topic") == PROFILE_TOPIC)
    newest = newest_states(profile_states(spark, data), deletions(log))
    return newest.select("id", "partition", "offset", "log_time", "group_id", "account_level", "last_visited", "amount_payed",
                         "country_code", "email", "segment", "n_messages")


def enrich_account_events(spark: SparkSession, data: str) -> DataFrame:
    """Every account event with its holder's profile as it stood when the event happened."""
    events = _decoded(spark, data, ACCOUNT_TOPIC, T.StructType([ACCOUNT_SCHEMA[f] for f in EVENT_FIELDS]))
    first = events.groupBy("partition", "event_id").agg(F.min_by(F.struct(*EVENT_FIELDS[1:]), "offset").alias("e"))
    states = profile_states(spark, data).select("id", *POSITION, "group_id", "account_level", "country_code", "email")
    joined = join_as_of(first.select("partition", "event_id", "e.*"), states, "account_id", "occurred_at")
    return joined.select("partition", *EVENT_FIELDS, "group_id", "account_level", "country_code", "email", F.col("log_time").alias("profile_time"))
