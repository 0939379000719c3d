"""Set-based building blocks of the insert-only versioned merge.

Every step is one declarative DataFrame plan over the whole batch, never a loop
over partitions:

* ``conform``: the table's columns by name, in table order;
* ``dedup``: one row per identity in the batch, the earliest read message wins;
* ``touched_keys`` / ``classify``: the partition keys a batch touches, new or existing;
* ``new_rows``: rows whose identity the live version of the same partition lacks
  (a null-safe anti join, so null keys and null identities match on replay);
* ``dirty_keys``: keys that gain rows and the version each moves to;
* ``merged_content``: live rows of dirty keys plus the new rows. Stored rows always
  win: this is not an upsert, a changed payload for a known identity is dropped.

Identity is checked per partition: the same identity may live under two keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.partitions import VERSION, live_versions, null_safe_equal


def conform(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Select the table's columns by name in table order; fail if one is missing."""
    names = {c.lower(): c for c in df.columns}
    missing = [f.name for f in table_schema.fields if f.name.lower() not in names]
    if missing:
        raise ValueError(f"input lacks table columns {missing}")
    return df.select(*[F.col(names[f.name.lower()]).alias(f.name) for f in table_schema.fields])


def row_fingerprint(df: DataFrame, columns: list[str]) -> "F.Column":
    """A 64-bit hash of the given columns; maps are hashed as sorted entry lists."""
    parts = []
    for c in columns:
        t = df.schema[c].dataType
        parts.append(F.array_sort(F.map_entries(F.col(c))) if isinstance(t, T.MapType) else F.col(c))
    return F.xxhash64(*parts)


def dedup(df: DataFrame, identity: list[str], order: list[str] | None = None,
          count_column: str | None = None, within: list[str] | None = None) -> DataFrame:
    """One row per identity (null equals null); the lowest ``order`` survives.

    With ``within`` (for example the batch number) that holds for each of its values separately.

    Implemented as an aggregate with ``min_by`` so the survivor is chosen
    map-side first: a hot identity never gathers all its rows in one task. Rows
    tied on ``order`` are broken by a hash of the whole row, so the same input
    always keeps the same survivor and a replayed batch dedups the same way.
    """
    within = within or []
    content = [c for c in df.columns if c not in within]
    identity = within + identity
    payload = [c for c in df.columns if c not in identity]
    if not order:
        if count_column:
            raise ValueError("counting copies needs an order")
        return df.dropDuplicates(identity)
    rank = F.struct(*[F.col(c) for c in order], row_fingerprint(df, content).alias("__h"))
    survivor = F.min_by(F.struct(*[F.col(c) for c in payload]), rank)
    aggs = [survivor.alias("__s")]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    out = df.groupBy(*identity).agg(*aggs)
    cols = [F.col(c) if c in identity else F.col(f"__s.{c}").alias(c) for c in df.columns]
    if count_column:
        cols.append(F.col(count_column))
    return out.select(*cols)


def normalise_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Empty-string keys become null: partition folders cannot tell them apart."""
    out = df
    for c in key_columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            out = out.withColumn(c, F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)))
    return out


def touched_keys(batch: DataFrame, key_columns: list[str], *measures: "F.Column") -> DataFrame:
    """Distinct partition keys of a batch with their row counts and any further aggregates."""
    return batch.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("n_rows"), *measures)


def classify(touched: DataFrame, registered: DataFrame, key_columns: list[str]) -> DataFrame:
    """Label touched keys ``new`` or ``existing`` with their live version."""
    versions = live_versions(registered, key_columns)
    joined = touched.join(versions, null_safe_equal(touched, versions, key_columns), "left")
    return joined.select(
        *[touched[c] for c in key_columns],
        F.when(versions["live_version"].isNotNull(), "existing").otherwise("new").alias("status"),
        versions["live_version"].alias("live_version"),
        F.coalesce(versions["n_registered"], F.lit(0)).cast("int").alias("n_registered"),
    )


def new_rows(batch: DataFrame, live: DataFrame, key_columns: list[str], identity: list[str]) -> DataFrame:
    """Batch rows whose (key, identity) no live row holds, compared null-safely.

    The join hashes on key *and* identity, so a hot partition key is spread over
    many tasks by its identities.
    """
    cols = key_columns + [c for c in identity if c not in key_columns]
    existing = live.select(*cols)
    return batch.join(existing, null_safe_equal(batch, existing, cols), "left_anti")


def dirty_keys(new: DataFrame, live: DataFrame, registered: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keys gaining rows: live version (0 if none), new version, new and live row counts."""
    gains = new.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("n_new"))
    versions = live_versions(registered, key_columns).select(*key_columns, "live_version")
    sizes = live.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("n_live"))
    a = gains.join(versions, null_safe_equal(gains, versions, key_columns), "left") \
        .select(*[gains[c] for c in key_columns], "n_new", "live_version")
    b = a.join(sizes, null_safe_equal(a, sizes, key_columns), "left") \
        .select(*[a[c] for c in key_columns], "n_new", "live_version", "n_live")
    return b.select(
        *key_columns,
        F.coalesce("live_version", F.lit(0)).cast("int").alias("live_version"),
        (F.coalesce("live_version", F.lit(0)) + 1).cast("int").alias("new_version"),
        "n_new",
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
    )


def merged_content(new: DataFrame, live: DataFrame, dirty: DataFrame, key_columns: list[str],
                   origin_column: str | None = None) -> DataFrame:
    """Full content of every dirty key at its new version: live rows plus new rows."""
    targets = dirty.select(*key_columns, "new_version")
    carried = live.drop(VERSION) if VERSION in live.columns else live
    parts = []
    for name, rows in (("live", carried), ("batch", new)):
        j = rows.join(targets, null_safe_equal(rows, targets, key_columns), "inner")
        sel = [rows[c] for c in rows.columns] + [targets["new_version"].alias(VERSION)]
        if origin_column:
            sel.append(F.lit(name).alias(origin_column))
        parts.append(j.select(*sel))
    return parts[0].unionByName(parts[1])
