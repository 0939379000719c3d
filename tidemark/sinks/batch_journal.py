"""What each merged batch offered to a table and which of its rows were added.

The insert-only merge drops rows whose identity is already stored. To take a batch back out
later, both sides must still be known: the rows it added, and the rows that later batches
offered in vain because of them. ``VersionedTable.save`` writes both here before it changes
the table, so a crash in between loses no record; a repeated save writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchJournal:
    """A folder of Parquet files, by batch number; numbers rise in the order in which batches are merged."""

    BATCH = "__batch"

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        # An empty append makes sure that a new folder can be read.
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy(self.BATCH).parquet(f"{self.folder}/{part}")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")

    @property
    def _with_batch(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(self.BATCH, T.LongType())])

    def offered_folder(self, batch: int) -> str:
        """Where a batch's deduplicated rows are written."""
        return f"{self.folder}/offered/{self.BATCH}={int(batch)}"

    def record_added(self, batch: int, rows: DataFrame) -> None:
        """Note rows that a batch is about to add; noting them twice does no harm."""
        rows.write.mode("append").parquet(f"{self.folder}/added/{self.BATCH}={int(batch)}")

    def added(self, batch: int) -> DataFrame:
        """Rows that a batch added, or that returned as its rows when another batch was withdrawn."""
        return self._read("added", self._with_batch).filter(F.col(self.BATCH) == batch).drop(self.BATCH)

    def offered(self, after: int) -> DataFrame:
        """Deduplicated rows of all later batches that were not withdrawn, with their batch number."""
        rows = self._read("offered", self._with_batch).filter(F.col(self.BATCH) > after)
        withdrawn = [b for b in self.withdrawn() if b > after]
        return rows.filter(~F.col(self.BATCH).isin(withdrawn)) if withdrawn else rows

    def withdrawn(self) -> list[int]:
        """Numbers of the batches taken back out."""
        marks = self._read("withdrawn", T.StructType([T.StructField("at", T.TimestampType()), T.StructField(self.BATCH, T.LongType())]))
        return sorted(r[0] for r in marks.select(self.BATCH).distinct().collect())

    def record_withdrawal(self, batch: int, returned: DataFrame) -> None:
        """Note a withdrawn batch and the rows that came back, which now count as added by their own batches."""
        returned.write.mode("append").partitionBy(self.BATCH).parquet(f"{self.folder}/added")
        mark = self.spark.range(1).select(F.current_timestamp().alias("at"), F.lit(int(batch)).cast("long").alias(self.BATCH))
        mark.write.mode("append").partitionBy(self.BATCH).parquet(f"{self.folder}/withdrawn")
