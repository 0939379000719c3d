"""Encode DataFrame rows as registry-framed Avro messages of a log frame.

Rows are encoded in Arrow batches by ``mapInArrow``; offsets are assigned with a
global order, so they are contiguous from 0 in the stated order.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import avro
from tidemark.operators.sequence import global_positions

cloudpickle.register_pickle_by_value(avro)

ENCODED = T.StructType([T.StructField("__rank", T.LongType()), T.StructField("value", T.BinaryType())])


def _fits(value: Column, node: dict, data_type: T.DataType) -> Column:
    """Whether ``value`` can be written as ``node`` (non-null where required, valid symbols and sizes)."""
    kind = node["type"]
    if kind == "union":
        branches = [b for b in node["branches"] if b["type"] != "null"]
        nullable = len(branches) < len(node["branches"])
        if len(branches) == 1:
            inner = _fits(value, branches[0], data_type)
            return (value.isNull() | inner) if nullable else inner
        return value.isNotNull() | F.lit(nullable)
    present = value.isNotNull()
    if kind == "null":
        return value.isNull()
    if kind == "enum":
        return present & value.isin(list(node["symbols"]))
    if kind == "fixed":
        return present & (F.length(value) == node["size"])
    if kind == "array" and isinstance(data_type, T.ArrayType):
        item = node["items"]
        if item["type"] == "union" and any(b["type"] == "null" for b in item["branches"]):
            return present
        return present & ~F.exists(value, lambda x: x.isNull())
    if kind == "map" and isinstance(data_type, T.MapType):
        item = node["values"]
        if item["type"] == "union" and any(b["type"] == "null" for b in item["branches"]):
            return present
        return present & ~F.exists(F.map_values(value), lambda x: x.isNull())
    if kind == "record" and isinstance(data_type, T.StructType):
        names = {f.name.lower(): f for f in data_type.fields}
        cond = present
        for field in node["fields"]:
            sub = names.get(field["name"].lower())
            if sub is None:
                cond = cond & _fits(F.lit(None), field["type"], T.NullType())
            else:
                cond = cond & _fits(value.getField(sub.name), field["type"], sub.dataType)
        return cond
    return present


def encodable(df: DataFrame, schema_json: str) -> Column:
    """Rows of ``df`` that the writer schema can represent (fields matched by lower-cased name)."""
    node = avro.parse_schema(schema_json)
    names = {f.name.lower(): f for f in df.schema.fields}
    cond = F.lit(True)
    for field in node["fields"]:
        f = names.get(field["name"].lower())
        if f is None:
            cond = cond & _fits(F.lit(None), field["type"], T.NullType())
        else:
            cond = cond & _fits(F.col(f.name), field["type"], f.dataType)
    return cond


def _canonical(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds and dates as epoch days, as the encoder takes them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def encode_values(rows: DataFrame, schema_json: str, schema_id: int) -> DataFrame:
    """Frame and encode every row; the writer's fields are matched by lower-cased name.

    Columns the writer schema lacks are ignored. ``rows`` must carry a ``__rank``
    column, which is passed through.
    """
    payload = _canonical(rows)
    header = bytes([0]) + int(schema_id).to_bytes(4, "big", signed=True)
    names = [c for c in payload.columns if c != "__rank"]

    def encode_batches(batches):
        import pyarrow as pa

        encode = avro.compile_body_encoder(schema_json)
        for batch in batches:
            records = batch.select(names).to_pylist()
            values = [header + encode(r) for r in records]
            yield pa.RecordBatch.from_arrays([batch.column("__rank"), pa.array(values, pa.binary())],
                                             names=["__rank", "value"])

    return payload.mapInArrow(encode_batches, ENCODED)


def encode_messages(rows: DataFrame, schema_json: str, schema_id: int, topic: str, partition: int,
                    order: list[str], first_offset: int = 0) -> DataFrame:
    """A log frame of the rows encoded as messages with contiguous offsets in ``order``.

    Offsets are global positions in ``order`` computed from a range-partitioned
    sort, so no single task sees all rows; encoding runs in Arrow batches.
    """
    placed = global_positions(rows, order, out="__rank")
    values = encode_values(placed, schema_json, schema_id)
    return values.select(
        F.lit(topic).alias("topic"), F.lit(partition).cast("int").alias("partition"),
        (F.col("__rank") - 1 + F.lit(first_offset)).cast("long").alias("offset"),
        F.lit(None).cast("binary").alias("key"), F.col("value"),
        F.current_timestamp().alias("log_time"),
    )
