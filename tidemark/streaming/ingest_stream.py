"""Streaming form of the ingestion job.

A streaming log frame (Kafka, or new files landing in a log folder) is consumed
with ``foreachBatch``: each micro-batch is decoded, its invalid messages are
added to the quarantine, and its valid rows are merged insert-only into the versioned table. Progress lives in the checkpoint, so a
restart resumes after the last committed micro-batch; a micro-batch that is
replayed after a failure merges to the same table state, because the merge is
idempotent and the quarantine takes each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import LOG_COLUMNS, decode_messages
from tidemark.plans.profiles import PROFILE_TOPIC, restore_profiles
from tidemark.session import new_folder
from tidemark.sinks.append_once import append_once
from tidemark.sinks.versioned_table import VersionedTable
from tidemark.sources.registry import SchemaRegistry
from tidemark.sources.tables import load

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("log_time", T.TimestampType()),
])


# Log files read by one micro-batch.
FILES_PER_BATCH = 64

PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_read", T.LongType()),
    T.StructField("n_quarantined", T.LongType()),
    T.StructField("n_new", T.LongType()),
    T.StructField("n_versions_written", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def start_ingest_stream(stream: DataFrame, registry: SchemaRegistry, table: VersionedTable,
                        checkpoint: str, quarantine: str, available_now: bool = True,
                        progress: str | None = None) -> StreamingQuery:
    """Start merging a streaming log frame into ``table``.

    With ``progress``, one row per micro-batch (rows read, set aside, added, versions
    and rows written) is kept there; a replayed micro-batch adds none.
    """
    spark = stream.sparkSession
    target = T.StructType(table.spec.schema.fields)

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        stage = new_folder(spark, f"microbatch-{batch_id}")
        decoded = decode_messages(batch, registry, target, keep=LOG_COLUMNS)
        decoded.write.mode("overwrite").parquet(f"{stage}/decoded")
        staged = spark.read.parquet(f"{stage}/decoded")
        bad = staged.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason", "schema_id")
        append_once(bad, quarantine, ["topic", "partition", "offset"])
        result = table.save(staged.where(F.col("reason").isNull()), order=["partition", "offset"], stage=stage)
        if progress is not None:
            counts = staged.agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")).first()
            row = (int(batch_id), int(counts.n), int(counts.bad), int(result.n_new), len(result.written),
                   int(result.rows_written))
            append_once(spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1), progress, ["batch_id"])

    writer = stream.writeStream.foreachBatch(merge_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def log_file_stream(spark: SparkSession, folder: str, file_glob: str, topic: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming log frame over Parquet log files landing in ``folder``."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == topic)


def stored_log(data: str) -> str:
    """A pattern for the log table of a data folder, whether it is one file or a folder of files.

    A plain path to a single file is refused as a streaming source; a pattern is not.
    """
    return f"{data.rstrip('/')}/profile_log.parque[t]"


def ingest_log_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream the profile topic into the table, stop, restart from the checkpoint; list live ids."""
    table = restore_profiles(spark, data)
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    checkpoint = new_folder(spark, "stream-checkpoint")
    quarantine = new_folder(spark, "stream-quarantine")
    for _ in range(2):
        query = start_ingest_stream(log_file_stream(spark, stored_log(data), "*.parquet", PROFILE_TOPIC, FILES_PER_BATCH),
                                    registry, table, checkpoint, quarantine)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return table.live().select("id").distinct()


def stream_progress_report(spark: SparkSession, data: str) -> DataFrame:
    """Per micro-batch of the streaming profile ingest: rows read, set aside, added and written.

    The stream is started, stopped and restarted from its checkpoint, so the report
    also shows that a restart reads no committed micro-batch again.
    """
    table = restore_profiles(spark, data)
    registry = SchemaRegistry.from_table(load(spark, data, "schema_registry"))
    checkpoint = new_folder(spark, "stream-checkpoint")
    quarantine = new_folder(spark, "stream-quarantine")
    progress = new_folder(spark, "stream-progress")
    for _ in range(2):
        query = start_ingest_stream(log_file_stream(spark, stored_log(data), "*.parquet", PROFILE_TOPIC, FILES_PER_BATCH),
                                    registry, table, checkpoint, quarantine, progress=progress)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress).select(*PROGRESS_SCHEMA.fieldNames())
