"""Attaching the small label table to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small


def labelled(docs: DataFrame, labels: DataFrame, column: str, value: int | None = None) -> DataFrame:
    """Documents whose label ``column`` is set (to ``value``, if given), with the label as ``label``.

    Labels are broadcast after a row count; a larger table is joined by a shuffle.
    A document with several label rows takes the largest label.
    """
    own = (labels.filter(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
           .groupBy(F.col("doc_id").alias("__label_id")).agg(F.max(column).cast("int").alias("__label")))
    if value is not None:
        own = own.filter(F.col("__label") == value)
    joined = docs.join(broadcast_if_small(own), docs["doc_id"] == F.col("__label_id")).drop("__label_id")
    return joined.drop("label").withColumnRenamed("__label", "label")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1: the CRC-32 of the id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
