"""From raw documents to token ids, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark
passages go, personal data is redacted, and what is left is encoded. Every stage takes
``(spark, docs, data_folder)`` and works on all that the one before it kept; its result is
written to the shared folder and read again. Stages that read texts in Python limit the
session's Arrow batches first, as documents are long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontaminate, near_duplicates, personal_data, toxicity
from tidemark.session import limit_arrow_batches, new_folder
from tidemark.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted toxic; the model learns from the labelled ones among them all."""
    limit_arrow_batches(spark)
    model = toxicity.train(docs, load(spark, folder, "labels"))
    return toxicity.toxicity(docs, model).filter("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by sharing 80% of their five-word shingles."""
    limit_arrow_batches(spark)
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark."""
    limit_arrow_batches(spark)
    found = decontaminate.find_passages(docs, load(spark, folder, "benchmark"))
    return decontaminate.without_passages(found).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    return found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    limit_arrow_batches(spark)
    return byte_bpe.encode_documents(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
