"""Named jobs over a data folder's text tables: each is ``(spark, data_folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, decontaminate, language_id, near_duplicates, periodic_runs, perplexity, personal_data,
                          quality_rules, source_mix, token_alignment, token_files, toxicity, url_rules)
from tidemark.llm.components import staged
from tidemark.llm.labels import fold
from tidemark.session import new_folder
from tidemark.sources.tables import load

#: Verdict, host and path of listed URL rules.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing 80% of their four-word shingles, and the one to keep of each group."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), words=4, percent=80)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.encode_documents(load(spark, folder, "documents"), with_ids=False, keep=["doc_id"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"), keep=["doc_id"])
    items = decontaminate.hit_items(F.col("passages"))
    hits = decontaminate.hit_words(F.col("passages")).cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and report each from the files: place, length and checksum."""
    return token_files.token_table(load(spark, folder, "documents"), new_folder(spark, "tokens"))


def fluent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, against its language's limit."""
    return perplexity.perplexity_filter(load(spark, folder, "documents"), load(spark, folder, "labels"), keep=["doc_id", "lang"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from two of three label folds."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    model = toxicity.train(docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    scored = toxicity.toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, by kind."""
    found = personal_data.find_personal_data(load(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(personal_data.joined(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address.

    The number in a page's address names the document made from it, whose labels tell
    whether the address is one to block: toxic or of low quality.
    """
    pages = load(spark, folder, "pages").select("page_id", "url")
    labels = load(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    source = F.regexp_extract(url_rules.path(F.col("url")), r"/([0-9]{1,18})", 1)
    labelled = (pages.filter(source != "").withColumn("doc_id", source.cast("long")).join(labels, "doc_id")
                .select("url", (F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False))).alias("blocked")))
    judged = url_rules.judge_urls(pages, labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = load(spark, folder, "documents")
    model = language_id.train(docs.filter(fold(F.col("doc_id"), 4) != 2))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it passes the rules and resembles trusted text."""
    return quality_rules.quality_rules(load(spark, folder, "documents"), load(spark, folder, "labels"), keep=["doc_id"])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how well the corpus supports its links."""
    aligned = token_alignment.align_tokens(load(spark, folder, "documents"), keep=["doc_id"])
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = staged(aligned.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b",
                                    "n_groups", "links", digest.alias("groups_sha256")), "aligned")
    pairs = staged(token_alignment.linked_pairs(aligned), "pairs")
    support = token_alignment.link_support(aligned, pairs, "row")
    counts = (F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum"))
    return aligned.drop("links").join(support, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *counts, "groups_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources, weighing 1, 2 and 3 in turn, takes."""
    mix = source_mix.mix_sources(load(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic passages of ``doc_id, text``: their number, the longest one, and digests of all and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs, keep=["doc_id"])
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    longest = F.array_min(ranked)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
