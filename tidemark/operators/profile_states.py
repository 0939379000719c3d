"""What a change log says about each identity: its newest state, its deletion, and its state at a given time.

A message with a value states the whole profile of its id; a message without one deletes the
id named by its key. The newest message by log time decides, ties going to the greatest log
partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import in_chunks

POSITION = ["log_time", "partition", "offset"]


def deleted_id(key: Column) -> Column:
    """The id that a tombstone's key names: its exact decimal text, so not ``007`` or `` 7``; else null."""
    text = key.cast("string")
    number = text.try_cast("long")
    return F.when(number.cast("string") == text, number)


def deletions(log: DataFrame) -> DataFrame:
    """``id`` and position of every message that deletes an id."""
    return log.filter(F.col("value").isNull()).select(deleted_id(F.col("key")).alias("id"), *POSITION).dropna(subset=["id"])


def deleted_ids(log: DataFrame) -> DataFrame:
    """Distinct ids that any message deletes."""
    return deletions(log).select("id").distinct()


def newest_states(states: DataFrame, deleted: DataFrame) -> DataFrame:
    """The newest state of every id not deleted since, with ``n_messages``, the number of its states.

    ``states`` holds ``id``, the position columns and a payload. Both are combined before the
    shuffle, so an id with very many messages doesn't gather in one task.
    """
    payload = [c for c in states.columns if c not in ("id", *POSITION)]
    stated = states.filter(F.col("id").isNotNull()).select("id", *POSITION, F.struct(*payload).alias("state"))
    empty = F.lit(None).cast(stated.schema["state"].dataType)
    rows = stated.unionByName(deleted.select("id", *POSITION, empty.alias("state")))
    last = F.max_by(F.struct(*POSITION, "state"), F.struct(*POSITION))
    newest = rows.groupBy("id").agg(last.alias("m"), F.count("state").alias("n_messages"))
    return newest.filter("m.state is not null").select("id", *(F.col(f"m.{c}").alias(c) for c in POSITION), "m.state.*", "n_messages")


def join_as_of(events: DataFrame, states: DataFrame, key: str, event_time: str, state_key: str = "id",
               chunks: int | None = None) -> DataFrame:
    """Add to every event the newest state of its ``key`` that is not later than ``event_time``.

    The state columns, all of ``states`` but ``state_key``, ``partition`` and ``offset``, follow
    the event's own; they are null for an event without such a state. Events and states are laid on
    one time line per key and cut into chunks of similar size, whatever the keys: within a chunk the
    last state is carried on, and each chunk starts with the last one before it. So a busy key is
    spread over many tasks.
    """
    added = [c for c in states.columns if c not in (state_key, "partition", "offset")]
    state = F.struct(*added)
    no_event, no_state = (F.lit(None).cast(df.select(s.alias("s")).schema["s"].dataType) for df, s in
                          ((events, F.struct(*events.columns)), (states, state)))
    moments = states.filter(F.col(state_key).isNotNull()).select(
        F.col(state_key).alias("__key"), F.col("log_time").alias("__time"), F.lit(0).alias("__event"), F.col("partition").alias("__p"),
        F.col("offset").alias("__o"), no_event.alias("e"), state.alias("s"))
    asked = events.select(F.col(key).alias("__key"), F.col(event_time).alias("__time"), F.lit(1).alias("__event"), F.lit(0).alias("__p"),
                          F.xxhash64(*_hashable(events)).alias("__o"), F.struct(*events.columns).alias("e"), no_state.alias("s"))
    order = ["__time", "__event", "__p", "__o"]
    rows = in_chunks(moments.unionByName(asked), ["__key", *order], chunks)

    last = rows.groupBy("__key", "__chunk").agg(F.max_by("s", F.when(F.col("s").isNotNull(), F.struct(*order))).alias("s"))
    before = Window.partitionBy("__key").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select("__key", "__chunk", F.last("s", ignorenulls=True).over(before).alias("carried"))
               .filter("carried is not null"))
    so_far = Window.partitionBy("__key", "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("s", F.last("s", ignorenulls=True).over(so_far)).filter("__event = 1")
    joined = found.join(carried, ["__key", "__chunk"], "left")
    return joined.select("e.*", F.when(F.col("__key").isNotNull(), F.coalesce("s", "carried")).alias("s")).select(*events.columns, "s.*")


def _hashable(df: DataFrame) -> list[Column]:
    return [F.map_entries(f.name) if f.dataType.typeName() == "map" else F.col(f.name) for f in df.schema.fields]
