"""A partitioned table whose partitions are rewritten as numbered versions.

Layout: ``<location>/<key>=<value>/.../partition_version=<n>/part-*.parquet``. The
catalog lists which versions are registered; the live content of a key is its
highest registered version. Saving a batch is an idempotent, insert-only merge:

1. the batch is deduplicated by identity (earliest read message wins) and its
   empty-string keys are normalised to null;
2. rows whose (key, identity) the live version already holds are dropped, all
   compared null-safely, so replaying a batch finds nothing new;
3. every key that gains rows is written **once**, in full (live rows plus new
   rows), as version ``live + 1`` (1 for a new key), with one write for all keys
   using dynamic partition overwrite, so a retried write replaces a half-written
   version folder instead of adding to it;
4. the new versions are registered, then every lower registered version of those
   keys is unregistered. Files are never deleted; clean keys are not touched.

With ``TableSpec.shared_versions`` a version need not repeat all rows of its key. Version ``v`` holds
what was added since version ``v`` without its lowest binary digit (6 since 4, 7 since 6, 8 since the
start), so a key's rows lie in a few versions that its highest one determines. Each row is then
written again a logarithmic number of times, not once with every later batch.

Offsets (or other progress) must be committed only after ``save`` returns.
One writer per table at a time: two concurrent writers would pick the same version.
"""

from __future__ import annotations

import datetime
import re
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import merge
from tidemark.operators.partitions import DEFAULT_PARTITION, VERSION, null_safe_equal
from tidemark.session import limit_listing_tasks, new_folder
from tidemark.sinks.batch_journal import BatchJournal

# Key lists up to this size (known on the driver) are broadcast to the executors.
MAX_BROADCAST_KEYS = 1_000_000
# Versions of several batches are written by one job until they hold so many rows.
ROWS_PER_WRITE = 5_000_000
# Partition registrations per ALTER TABLE statement.
DDL_BATCH = 200


@dataclass(frozen=True)
class TableSpec:
    """What a versioned table is: name, folder, columns and the roles of columns.

    ``schema`` lists the table columns in table order without the version column;
    the key columns come last, as the catalog orders partition columns. A version gets
    ``files_per_partition`` files, or as many as it takes to keep each within ``rows_per_file``
    (None: no limit), so that several tasks share a large key. ``shared_versions`` lets the rows of a
    key lie in several versions, for tables that many batches are merged into.
    """

    name: str
    location: str
    schema: T.StructType
    key_columns: list[str]
    identity: list[str]
    sort_columns: list[str] = field(default_factory=list)
    files_per_partition: int = 1
    rows_per_file: int | None = 2_000_000
    file_format: str = "parquet"
    shared_versions: bool = False

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key_schema(self) -> T.StructType:
        return T.StructType([self.schema[c] for c in self.key_columns])

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(VERSION, T.IntegerType(), True)])


@dataclass
class SaveResult:
    """What one save did: keys it touched, keys it wrote and the row counts (``n_live``: stored rows written again)."""

    n_input: int = 0
    n_unique: int = 0
    n_new: int = 0
    touched: list[dict] = field(default_factory=list)
    written: list[dict] = field(default_factory=list)

    @property
    def rows_written(self) -> int:
        return sum(w["n_new"] + w["n_live"] for w in self.written)


def _sql_literal(value, data_type: T.DataType) -> str:
    if value is None:
        return "null"
    if isinstance(data_type, T.StringType):
        escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(data_type, T.DateType):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class VersionedTable:
    """Read and merge into one versioned table registered in the session catalog."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        limit_listing_tasks(spark)
        #: Version folders that this object wrote, as (keys..., version): the only ones whose files may be removed.
        self.made: set[tuple] = set()
        #: Rows of versions that were written or counted before, so that later merges need not count them.
        self.sizes: dict[tuple, int] = {}

    def made_it(self, version: dict) -> bool:
        """Whether this object wrote the folder of a ``keys..., partition_version`` dict."""
        return tuple(version[c] for c in self.spec.key_columns + [VERSION]) in self.made

    # ------------------------------------------------------------------ catalog

    @classmethod
    def create(cls, spark: SparkSession, spec: TableSpec) -> "VersionedTable":
        """Create the external table (if absent) over ``spec.location``."""
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spec.full_schema.fields)
        parts = ", ".join(_quote(c) for c in spec.key_columns + [VERSION])
        location = spec.location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {spec.name} ({cols}) USING {spec.file_format} "
            f"PARTITIONED BY ({parts}) LOCATION '{location}'"
        )
        return cls(spark, spec)

    def registrations(self) -> list[dict]:
        """Registered ``(keys..., partition_version)`` as dicts, typed like the catalog.

        The listing is catalog metadata that the driver already holds, so it is
        parsed here rather than in a Spark job.
        """
        rows = self.spark.sql(f"SHOW PARTITIONS {self.spec.name}").collect()
        return [parse_spec_text(r[0], self.spec.key_schema) for r in rows]

    def registered(self) -> DataFrame:
        """Registered ``(keys..., partition_version)`` rows as a DataFrame."""
        schema = T.StructType(list(self.spec.key_schema.fields) + [T.StructField(VERSION, T.IntegerType())])
        cols = self.spec.key_columns + [VERSION]
        return self.spark.createDataFrame([tuple(r[c] for c in cols) for r in self.registrations()], schema)

    def live_versions(self) -> dict[tuple, int]:
        """The highest registered version of every key."""
        best: dict[tuple, int] = {}
        for r in self.registrations():
            k = tuple(r[c] for c in self.spec.key_columns)
            best[k] = max(best.get(k, r[VERSION]), r[VERSION])
        return best

    def pieces(self, version: int) -> list[int]:
        """The versions that hold a key's rows when ``version`` is its highest; unregistered ones add nothing."""
        if not self.spec.shared_versions:
            return [version]
        found = []
        while version > 0:
            found.append(version)
            version &= version - 1
        return found

    def share_versions(self) -> "VersionedTable":
        """From now on let the rows of a key lie in several versions, as a table does that many batches are merged into."""
        self.repair()
        self.spec = replace(self.spec, shared_versions=True)
        return self

    def next_whole(self, version: int) -> int:
        """The first version above ``version`` that holds all rows of its key by itself."""
        return 1 << version.bit_length() if self.spec.shared_versions else version + 1

    def _partition_clause(self, row: dict) -> str:
        terms = [f"{_quote(c)}={_sql_literal(row[c], self.spec.schema[c].dataType)}" for c in self.spec.key_columns]
        terms.append(f"{VERSION}={int(row[VERSION])}")
        return "PARTITION (" + ", ".join(terms) + ")"

    def register(self, rows: list[dict]) -> None:
        """Register version folders (``keys..., partition_version`` dicts)."""
        for i in range(0, len(rows), DDL_BATCH):
            clauses = " ".join(self._partition_clause(r) for r in rows[i:i + DDL_BATCH])
            self.spark.sql(f"ALTER TABLE {self.spec.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.spec.name)

    def unregister(self, rows: list[dict]) -> None:
        """Unregister versions; their files stay on disk."""
        if not rows:
            return
        for i in range(0, len(rows), DDL_BATCH):
            clauses = ", ".join(self._partition_clause(r) for r in rows[i:i + DDL_BATCH])
            self.spark.sql(f"ALTER TABLE {self.spec.name} DROP IF EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.spec.name)

    def repair(self) -> list[dict]:
        """Unregister every registered version that its key's highest one replaces.

        Returns the kept ``(keys..., partition_version, n_unregistered)`` rows.
        Repairing twice changes nothing; no file is deleted.
        """
        keys = self.spec.key_columns
        reg = self.registrations()
        best = self.live_versions()
        lower = [r for r in reg if r[VERSION] not in self.pieces(best[tuple(r[c] for c in keys)])]
        self.unregister(lower)
        counts: dict[tuple, int] = {}
        for r in lower:
            k = tuple(r[c] for c in keys)
            counts[k] = counts.get(k, 0) + 1
        return [dict(zip(keys, k)) | {VERSION: v, "n_unregistered": counts.get(k, 0)} for k, v in best.items()]

    # ------------------------------------------------------------------ reads

    def stored(self) -> DataFrame:
        """Rows of every *registered* version, read with the catalog schema."""
        return self.spark.table(self.spec.name)

    def files(self) -> DataFrame:
        """Rows of every version folder in storage, registered or not."""
        return self.spark.read.schema(self.spec.full_schema).format(self.spec.file_format).load(self.spec.location)

    def _versions_frame(self, versions: list[tuple]) -> DataFrame:
        schema = T.StructType(list(self.spec.key_schema.fields) + [T.StructField("live_version", T.IntegerType())])
        frame = self.spark.createDataFrame(versions, schema)
        return F.broadcast(frame) if len(versions) <= MAX_BROADCAST_KEYS else frame

    def live(self, keys: list[dict] | None = None, versions: dict[tuple, int] | None = None) -> DataFrame:
        """The live rows: the highest registered version of each key, with those it builds on.

        With ``keys`` only those keys are read.
        """
        cols = self.spec.key_columns
        versions = dict(versions if versions is not None else self.live_versions())
        if keys is not None:
            wanted = {tuple(k[c] for c in cols) for k in keys}
            versions = {k: v for k, v in versions.items() if k in wanted}
        return self.rows_of([(*k, piece) for k, v in versions.items() for piece in self.pieces(v)])

    def rows_of(self, versions: list[tuple]) -> DataFrame:
        """Rows of the given registered (keys..., version).

        Literal predicates on every key column and on the version prune folders before any
        file is opened; an exact null-safe semi-join against the list follows.
        """
        cols = self.spec.key_columns
        stored = self.stored()
        if not versions:
            return stored.where(F.lit(False))
        pruned = stored.where(_column_predicate([dict(zip(cols, v)) for v in versions], cols)
                              & F.col(VERSION).isin(sorted({v[-1] for v in versions})))
        frame = self._versions_frame(versions)
        cond = null_safe_equal(pruned, frame, cols) & (pruned[VERSION] == frame["live_version"])
        return pruned.join(frame, cond, "left_semi")

    def count_rows(self, versions: list[tuple]) -> dict[tuple, int]:
        """Rows of each (keys..., version); only versions that weren't written or counted here before are read."""
        unknown = [v for v in versions if v not in self.sizes]
        if unknown:
            self.sizes |= dict.fromkeys(unknown, 0)
            for r in merge.touched_keys(self.rows_of(unknown), self.spec.key_columns + [VERSION]).collect():
                self.sizes[tuple(r)[:-1]] = r.n_rows
        return {v: self.sizes[v] for v in versions}

    # ------------------------------------------------------------------ writes

    def write_versions(self, content: DataFrame, sizes: dict[tuple, int] | None = None) -> None:
        """Write rows carrying ``partition_version`` into their version folders.

        Each written folder is replaced whole (dynamic partition overwrite). ``sizes`` tells the
        rows of (keys..., version), which decide the number of files; rows are spread over them by
        a hash of the identity. Each file is sorted by the sort columns.
        """
        spec = self.spec
        parts = spec.key_columns + [VERSION]
        rows = content.select(*spec.data_columns, F.col(VERSION).cast("int").alias(VERSION))
        files = F.lit(spec.files_per_partition)
        limit = spec.rows_per_file
        large = [(*k, -(-n // limit)) for k, n in (sizes or {}).items() if limit and n > limit * spec.files_per_partition]
        if large:
            known = self.spark.createDataFrame(large, T.StructType([*self.spec.key_schema.fields, T.StructField(VERSION, T.IntegerType()),
                                                                    T.StructField("__files", T.LongType())]))
            own = known.select(*(F.col(c).alias(f"__{c}") for c in parts), "__files")
            same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in parts))
            rows = rows.join(F.broadcast(own) if len(large) <= MAX_BROADCAST_KEYS else own, same, "left")
            files = F.coalesce("__files", files)
        # With a stated number of tasks, adaptive execution doesn't let a few tasks write the files of many small keys.
        # Tasks without a file take time too, so few keys get fewer tasks; no fewer than 32, lest large ones meet in one.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if sizes:
            tasks = min(tasks, max(32, spec.files_per_partition * len(sizes)))
        tasks = max([tasks, spec.files_per_partition, *(k[-1] for k in large)])
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in spec.identity]), files)
        rows = rows.repartition(tasks, *[F.col(c) for c in parts], spread).select(*spec.data_columns, VERSION)
        (rows.sortWithinPartitions(*parts, *spec.sort_columns).write.format(spec.file_format)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).save(spec.location))

    def publish(self, content: DataFrame, versions: dict[tuple, int], rows: dict[tuple, int]) -> None:
        """Write the content of new versions of some keys, ``rows`` each, and make these the live ones.

        New versions are registered before those that they replace are unregistered.
        """
        keys = self.spec.key_columns
        targets = self._versions_frame([(*k, v) for k, v in versions.items()]).withColumnRenamed("live_version", VERSION)
        sizes = {(*k, v): rows[k] for k, v in versions.items()}
        self.write_versions(content.join(targets, null_safe_equal(content, targets, keys)).select(
            *(content[c] for c in content.columns), targets[VERSION]), sizes)
        self.made |= sizes.keys()
        self.sizes |= sizes
        self._swap(versions)

    def _swap(self, versions: dict[tuple, int]) -> None:
        """Register the written versions, then unregister those that they replace."""
        keys = self.spec.key_columns
        self.register([dict(zip(keys, k)) | {VERSION: v} for k, v in versions.items()])
        kept = {k: self.pieces(v) for k, v in versions.items()}
        self.unregister([r for r in self.registrations()
                         if r[VERSION] not in kept.get(tuple(r[c] for c in keys), [r[VERSION]])])

    def save(self, batch: DataFrame, order: list[str] | None = None, stage: str | None = None,
             journal: BatchJournal | None = None, number: int | None = None) -> SaveResult:
        """Merge ``batch`` insert-only; see the module docstring for the steps.

        ``order`` names the columns whose lowest value picks the surviving copy of
        an identity (for example the log partition and offset it was read from);
        copies at the same position are told apart by their key, then by content.
        With a ``journal``, the batch is noted there under ``number`` and can be withdrawn later.
        """
        spec = self.spec
        keys, ident = spec.key_columns, spec.identity
        spark = self.spark
        stage = stage or new_folder(spark, "stage")
        extra = [c for c in (order or []) if c not in spec.data_columns]
        rows = merge.normalise_keys(batch.select(*[F.col(c) for c in spec.data_columns + extra]), keys)
        ranking = (order or []) + [c for c in keys if c not in (order or [])] if order else None
        unique = merge.dedup(rows, ident, ranking).select(*spec.data_columns)
        offered = journal.offered_folder(number) if journal else f"{stage}/unique"
        unique.write.mode("overwrite").parquet(offered)
        unique = spark.read.schema(spec.schema).parquet(offered)

        first = F.col(ident[0])
        found = [r.asDict() for r in merge.touched_keys(unique, keys, F.min(first).alias("__low"), F.max(first).alias("__high")).collect()]
        result = SaveResult(touched=[{c: v for c, v in t.items() if c not in ("__low", "__high")} for t in found],
                            n_unique=sum(t["n_rows"] for t in found))
        if not found:
            return result
        versions = self.live_versions()
        # Files are sorted and keep the range of every column, so those that can't hold the batch's identities are skipped.
        low, high = (pick((t[c] for t in found if t[c] is not None), default=None) for pick, c in ((min, "__low"), (max, "__high")))
        live = self.live(keys=found, versions=versions).filter(first.isNull() | first.between(F.lit(low), F.lit(high)))
        if result.n_unique <= MAX_BROADCAST_KEYS:
            # Only stored rows that the batch repeats are compared further, so the table isn't shuffled for every batch.
            offered_ids = unique.select(*ident)
            live = live.join(F.broadcast(offered_ids), null_safe_equal(live, offered_ids, ident), "left_semi")
        merge.new_rows(unique, live, keys, ident).write.mode("overwrite").parquet(f"{stage}/new_rows")
        fresh = spark.read.schema(spec.schema).parquet(f"{stage}/new_rows")
        if journal:
            journal.record_added(number, fresh)

        gains = [r.asDict() for r in merge.touched_keys(fresh, keys).collect()]
        if not gains:
            return result
        taken_over = [v for g in gains for v in self._taken_over(tuple(g[c] for c in keys), versions)]
        result.written = self._next_versions(gains, versions, self.count_rows(taken_over))
        result.n_new = sum(w["n_new"] for w in result.written)

        versions, rows = ({tuple(w[c] for c in keys): value(w) for w in result.written} for value in
                          (lambda w: w["new_version"], lambda w: w["n_live"] + w["n_new"]))
        self.publish(fresh.unionByName(self.rows_of(taken_over).drop(VERSION)), versions, rows)
        return result

    def _taken_over(self, key: tuple, versions: dict[tuple, int]) -> list[tuple]:
        """The (keys..., version) that the next version of a key replaces, and whose rows it takes over."""
        kept = self.pieces(versions.get(key, 0) + 1)
        return [(*key, v) for v in self.pieces(versions[key]) if v not in kept] if key in versions else []

    def _next_versions(self, gains: list[dict], versions: dict[tuple, int], sizes: dict[tuple, int]) -> list[dict]:
        """What is written for keys that gain ``n_rows``: versions before and after, new rows and stored rows."""
        keys = self.spec.key_columns
        found = []
        for g in gains:
            key = tuple(g[c] for c in keys)
            live = versions.get(key, 0)
            found.append({c: g[c] for c in keys} | {"live_version": live, "new_version": live + 1, "n_new": g["n_rows"],
                                                    "n_live": sum(sizes[v] for v in self._taken_over(key, versions))})
        return found

    def save_batches(self, batches: DataFrame, number: str, order: list[str] | None = None,
                     rows_per_write: int = ROWS_PER_WRITE) -> list[tuple]:
        """Merge all batches in ascending ``number``, each on the result of the one before: ``(number, SaveResult)`` of each.

        The table ends as after one ``save`` per batch: every version that a batch makes is written in full
        and registered in its turn. What doesn't depend on that is done once for all batches: copies within
        each are dropped, and a row is added by the first batch that offers its key and identity, unless the
        table holds it already. Small batches are written together until they reach ``rows_per_write`` rows
        (0: one write per batch). Rows without a number belong to no batch.
        """
        spec = self.spec
        keys, ident = spec.key_columns, spec.identity
        stage = new_folder(self.spark, "stage")
        extra = [c for c in (order or []) if c not in spec.data_columns]
        rows = batches.select(F.col(number).alias("__batch"), *(F.col(c) for c in spec.data_columns + extra))
        ranking = order + [c for c in keys if c not in order] if order else None
        unique = merge.dedup(merge.normalise_keys(rows.where(F.col("__batch").isNotNull()), keys), ident, ranking, within=["__batch"])
        unique = unique.select("__batch", *spec.data_columns)
        unique.write.parquet(f"{stage}/unique")
        unique = self.spark.read.schema(unique.schema).parquet(f"{stage}/unique")

        results: dict = {}
        for t in (r.asDict() for r in merge.touched_keys(unique, ["__batch", *keys]).collect()):
            result = results.setdefault(t.pop("__batch"), SaveResult())
            result.touched.append(t)
            result.n_unique += t["n_rows"]
        if not results:
            return []
        versions = self.live_versions()
        live = self.live(keys=[t for r in results.values() for t in r.touched], versions=versions)
        # Only keys and identities are compared; whole rows are moved once, to be kept or dropped.
        row_id = [*keys, *(c for c in ident if c not in keys)]
        added = merge.new_rows(unique.groupBy(*row_id).agg(F.min("__batch").alias("__batch")), live, keys, ident)
        offers = self.spark.read.schema(unique.schema).parquet(f"{stage}/unique")
        # One folder per batch, in several files when there are fewer batches than tasks.
        part = F.pmod(F.xxhash64(*ident), F.lit(-(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // len(results))))
        (offers.join(added, null_safe_equal(offers, added, ["__batch", *row_id]), "left_semi").repartition("__batch", part)
         .write.partitionBy("__batch").parquet(f"{stage}/new_rows"))
        fresh = self.spark.read.schema(unique.schema).parquet(f"{stage}/new_rows")
        gains: dict = {}
        for g in (r.asDict() for r in merge.touched_keys(fresh, ["__batch", *keys]).collect()):
            gains.setdefault(g.pop("__batch"), []).append(g)
        row_counts = self.count_rows([(*k, v) for k in {tuple(g[c] for c in keys) for own in gains.values() for g in own} if k in versions
                                      for v in self.pieces(versions[k])])
        together: dict = {}
        for n in sorted(gains):
            result = results[n]
            together[n] = result.written = self._next_versions(gains[n], versions, row_counts)
            result.n_new = sum(w["n_new"] for w in result.written)
            versions |= {tuple(w[c] for c in keys): w["new_version"] for w in result.written}
            row_counts |= {(*(w[c] for c in keys), w["new_version"]): w["n_live"] + w["n_new"] for w in result.written}
            if sum(results[m].rows_written for m in together) >= rows_per_write or n == max(gains):
                self._write_batches(fresh, together)
                together = {}
        return sorted(results.items(), key=lambda r: r[0])

    def _write_batches(self, fresh: DataFrame, written: dict) -> None:
        """Write the versions that some batches make of the table in one job, then publish them batch by batch.

        ``written`` lists them per batch number, as in ``SaveResult``. A version holds the rows that its key
        gained up to then, from the start or, with shared versions, since the version that it builds on.
        """
        keys = self.spec.key_columns
        made = [(*(w[c] for c in keys), n, w["new_version"], (self.pieces(w["new_version"]) + [0])[1]) for n, own in written.items() for w in own]
        before: dict[tuple, int] = {}
        lowest: dict[tuple, int] = {}
        for w, m in zip((w for own in written.values() for w in own), made):
            key = tuple(w[c] for c in keys)
            before.setdefault(key, w["live_version"])
            lowest[key] = min(m[-1], lowest.get(key, m[-1]))
        stored = self.rows_of([(*k, v) for k, live in before.items() if live for v in self.pieces(live) if v > lowest[k]])

        fields = [*self.spec.key_schema.fields, fresh.schema["__batch"], T.StructField("__version", T.IntegerType()), T.StructField("__after", T.IntegerType())]
        gained, targets = (self.spark.createDataFrame(made, T.StructType(fields)) for _ in range(2))
        if len(made) <= MAX_BROADCAST_KEYS:
            gained, targets = F.broadcast(gained), F.broadcast(targets)
        rows = fresh.where(F.col("__batch").isin(list(written)))
        rows = rows.join(gained, null_safe_equal(rows, gained, ["__batch", *keys])).select(
            *(rows[c] for c in self.spec.data_columns), gained["__version"].alias(VERSION)).unionByName(stored)
        content = rows.join(targets, null_safe_equal(rows, targets, keys) & (rows[VERSION] > targets["__after"])
                            & (rows[VERSION] <= targets["__version"]))
        sizes = {(*(w[c] for c in keys), w["new_version"]): w["n_live"] + w["n_new"] for own in written.values() for w in own}
        self.write_versions(content.select(*(rows[c] for c in self.spec.data_columns), targets["__version"].alias(VERSION)), sizes)
        self.made |= sizes.keys()
        self.sizes |= sizes
        for own in written.values():
            self._swap({tuple(w[c] for c in keys): w["new_version"] for w in own})

    # ------------------------------------------------------------------ restore

    @classmethod
    def restore(cls, spark: SparkSession, spec: TableSpec, files: DataFrame,
                registrations: DataFrame, spec_column: str = "partition_spec") -> "VersionedTable":
        """Rebuild a table from a listing of its stored rows and its catalog listing.

        ``files`` holds the table columns plus ``partition_version`` for every stored
        row of every version folder (registered or not); ``registrations`` holds the
        catalog's partition specs. Folders are written as stored, then only the
        listed versions are registered.
        """
        table = cls(spark, spec)
        rows = files.select(*spec.data_columns, F.col(VERSION).cast("int").alias(VERSION))
        table.sizes = {tuple(r)[:-1]: r.n_rows for r in merge.touched_keys(rows, spec.key_columns + [VERSION]).collect()}
        table.write_versions(rows, table.sizes)
        table.made = set(table.sizes)
        cls.create(spark, spec)
        listed = [parse_spec_text(r[0], spec.key_schema)
                  for r in registrations.select(spec_column).distinct().collect()]
        table.register(listed)
        return table


def parse_spec_text(spec: str, keys: T.StructType) -> dict:
    """Typed ``{key: value, partition_version: n}`` from ``k=v/.../partition_version=n``."""
    values = {}
    for part in spec.split("/"):
        name, _, raw = part.partition("=")
        values[unescape_path_name(name)] = None if raw == DEFAULT_PARTITION else unescape_path_name(raw)
    out = {f.name: _typed(values.get(f.name), f.dataType) for f in keys.fields}
    out[VERSION] = int(values[VERSION])
    return out


def unescape_path_name(text: str) -> str:
    """Undo Hive path escaping of one folder name component."""
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), text)


def _typed(value: str | None, data_type: T.DataType):
    if value is None:
        return None
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(data_type, T.BooleanType):
        return value.lower() == "true"
    if isinstance(data_type, T.DateType):
        return datetime.date.fromisoformat(value)
    if isinstance(data_type, T.DecimalType):
        return Decimal(value)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return float(value)
    return value


def _column_predicate(keys: list[dict], columns: list[str]) -> Column:
    """Per key column, ``IN (values) OR IS NULL``: a superset of the keys that prunes folders."""
    cond = None
    for c in columns:
        values = sorted({k[c] for k in keys if k[c] is not None})
        term = F.col(c).isin(values) if values else F.lit(False)
        if any(k[c] is None for k in keys):
            term = term | F.col(c).isNull()
        cond = term if cond is None else cond & term
    return cond


def rows_with_keys(rows: DataFrame, keys: list[dict], columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` equal one of ``keys``, null equalling null.

    A join, so any number of keys works; per-column value lists prune folders first.
    """
    if not keys:
        return rows.where(F.lit(False))
    schema = T.StructType([rows.schema[c] for c in columns])
    for f in schema.fields:
        f.nullable = True
    wanted = rows.sparkSession.createDataFrame([tuple(k[c] for c in columns) for k in keys], schema)
    pruned = rows.where(_column_predicate(keys, columns))
    return pruned.join(F.broadcast(wanted) if len(keys) <= MAX_BROADCAST_KEYS else wanted,
                       null_safe_equal(pruned, wanted, columns), "left_semi")
