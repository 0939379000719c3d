"""Decode registry-framed Avro messages of a log frame into typed columns.

The framing checks (null value, too short, bad magic byte, unknown schema id) are
built-in column expressions. The Avro bodies are decoded in Arrow batches by
``mapInArrow``: each task compiles one reader per writer schema id it meets and
reads every body in full, so a body that ends early, is malformed or leaves bytes
over is marked ``undecodable`` instead of failing the job.

Writer fields are matched to the requested columns by lower-cased name; a column
the writer lacks is null, and writer fields nobody asked for are parsed (to check
the body) but never materialised.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import avro, framing
from tidemark.sources.registry import SchemaRegistry

cloudpickle.register_pickle_by_value(avro)

ID_COLUMNS = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "log_time"]


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def spread(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_tasks`` tasks when its scan yields fewer.

    Python work is spread over every core even when the input is a few large row
    groups; an input that already has enough splits is left as it is (no shuffle).
    """
    try:
        tasks = min_tasks or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    return df.repartition(tasks) if splits < tasks else df


def decode_messages(log: DataFrame, registry: SchemaRegistry, target: T.StructType,
                    keep: list[str] | None = None) -> DataFrame:
    """Decode every message of ``log`` onto the columns of ``target``.

    Returns one row per input message: the ``keep`` columns (default topic,
    partition, offset), ``schema_id`` (the framed id, null below 5 bytes), ``reason``
    (null for a valid message, else why it cannot be decoded) and the ``target``
    columns, null for invalid messages.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keep = list(keep or ID_COLUMNS)
    target = _nullable(target)
    clash = set(keep) & {f.name for f in target.fields}
    if clash:
        raise ValueError(f"columns both kept and decoded: {sorted(clash)}")
    frames = log.select(
        *[F.col(c) for c in keep],
        F.col("value").alias("__value"),
        framing.schema_id("value").alias("schema_id"),
        framing.frame_reason(registry.ids, "value").alias("reason"),
    )
    keep_fields = [frames.schema[c] for c in keep]
    out_schema = T.StructType(
        keep_fields
        + [T.StructField("schema_id", T.IntegerType(), True), T.StructField("reason", T.StringType(), True)]
        + list(target.fields)
    )
    arrow_out = to_arrow_schema(out_schema)
    schemas = dict(registry.schemas)
    target_names = [f.name for f in target.fields]
    header = framing.HEADER_BYTES
    undecodable = framing.UNDECODABLE

    def decode_batches(batches):
        import pyarrow as pa

        decoders = {}
        for batch in batches:
            values = batch.column("__value").to_pylist()
            sids = batch.column("schema_id").to_pylist()
            reasons = batch.column("reason").to_pylist()
            columns = {name: [None] * batch.num_rows for name in target_names}
            for i, value in enumerate(values):
                if reasons[i] is not None:
                    continue
                sid = sids[i]
                decode = decoders.get(sid)
                if decode is None:
                    decode = decoders[sid] = avro.compile_body_decoder(schemas[sid], target)
                try:
                    record = decode(value[header:])
                except Exception:
                    reasons[i] = undecodable
                    continue
                for name in target_names:
                    columns[name][i] = record[name]
            for name in target_names:
                kind = arrow_out.field(name).type
                try:
                    pa.array(columns[name], type=kind)
                except (pa.ArrowException, ArithmeticError, TypeError, ValueError):
                    # A value that the column's type cannot hold: only its own message is set aside.
                    for i, value in enumerate(columns[name]):
                        if not _fits(value, kind):
                            reasons[i] = undecodable
                            for other in target_names:
                                columns[other][i] = None
            arrays = [batch.column(c).cast(arrow_out.field(c).type) for c in keep]
            arrays.append(batch.column("schema_id"))
            arrays.append(pa.array(reasons, type=pa.string()))
            for name in target_names:
                arrays.append(pa.array(columns[name], type=arrow_out.field(name).type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return spread(frames).mapInArrow(decode_batches, out_schema)


def _fits(value, kind) -> bool:
    import pyarrow as pa

    try:
        pa.array([value], type=kind)
    except (pa.ArrowException, ArithmeticError, TypeError, ValueError):
        return False
    return True


def valid_rows(decoded: DataFrame) -> DataFrame:
    """Rows that decoded cleanly, without the ``reason`` column."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    """Rows that could not be decoded, with their reason."""
    return decoded.where(F.col("reason").isNotNull())
