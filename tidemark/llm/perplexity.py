"""Quality by perplexity under an interpolated modified Kneser-Ney n-gram model.

The model predicts every byte from those before it. Its counts come from all trusted
documents and grow with them: they are hash-partitioned tables, and joins bring together
each n-gram's count, its context's total and the probability one order below. The result,
a probability for every n-gram that the documents hold, is joined with each document's own.
A document is dropped when its perplexity lies far above that of trusted documents of
its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.components import staged
from tidemark.llm.labels import labelled
from tidemark.operators.joins import broadcast_if_small

ORDER = 5
SYMBOLS = 256
#: Text whose n-grams are counted together before they leave a task.
COUNTED_BYTES = 8 << 20
#: N-grams up to this number are broadcast to the documents; more are joined by a shuffle.
MAX_BROADCAST_GRAMS = 4_000_000


def grams(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    """The number of each run of ``ORDER`` bytes, and whether it lies in one text."""
    n = len(block.data) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    joined = block.data[:n].astype(np.int64)
    for j in range(1, ORDER):
        joined = joined * SYMBOLS + block.data[j:j + n]
    whole = np.ones(len(block.data), bool)
    for j in range(1, ORDER):
        last = block.offsets[1:] - j
        whole[last[last >= block.offsets[:-1]]] = False
    return joined, whole[:n]


def gram_counts(docs: DataFrame, text: str) -> DataFrame:
    """``gram, n`` over all documents: counted within tasks, then summed by gram."""
    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        seen, n = np.unique(np.concatenate(held), return_counts=True)
        for i in range(0, len(seen), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(seen[i:i + 100_000]), pa.array(n[i:i + 100_000])], names=["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in T.blocks(batch.column(0)):
                gram, whole = grams(block)
                held.append(gram[whole])
                size += len(gram)
                if size > COUNTED_BYTES:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def discount(counts: DataFrame) -> Column:
    """What to take from a count of one, two, and three or more, from how many grams have each count."""
    row = counts.agg(*(F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(row[f"n{k}"] or 0, 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(k - (k + 1) * y * up / at, 0.05), k - 0.05) for k, up, at in ((1, n2, n1), (2, n3, n2), (3, n4, n3)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def kneser_ney(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gram, logp``: natural log probability of the last byte of every wanted gram, given those before it.

    ``counts`` holds ``gram, n`` of the text to learn from; ``wanted`` holds distinct ``gram``.
    """
    orders, asked = [counts], [wanted.select("gram")]
    for k in range(ORDER - 1, 0, -1):
        shorter = (F.col("gram") % SYMBOLS ** k).alias("gram")
        orders.append(orders[-1].groupBy(shorter).agg(F.count(F.lit(1)).alias("n")))
        asked.append(asked[-1].select(shorter).distinct())
    lower = None
    for k, (counted, grams_asked) in enumerate(zip(reversed(orders), reversed(asked)), 1):
        context = F.floor(F.col("gram") / SYMBOLS).alias("context")
        taken = counted.withColumn("taken", discount(counted))
        totals = taken.groupBy(context).agg(F.sum("n").alias("total"), F.sum("taken").alias("spare"))
        known = taken.select("gram", (F.col("n") - F.col("taken")).alias("own"))
        rows = (grams_asked.select("gram", context, (F.col("gram") % SYMBOLS ** (k - 1)).alias("shorter"))
                .join(known, "gram", "left").join(totals, "context", "left"))
        below = F.lit(1 / SYMBOLS)
        if lower is not None:
            rows, below = rows.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter"), F.col("below")
        p = F.coalesce(F.col("own") / F.col("total"), F.lit(0.0)) + F.coalesce(F.col("spare") / F.col("total"), F.lit(1.0)) * below
        lower = staged(rows.select("gram", p.alias("p")), "probabilities")
    return lower.select("gram", F.log("p").cast("float").alias("logp"))


class Model:
    """Log probabilities of all n-grams of some documents, ready to be joined with each document's own."""

    def __init__(self, table: DataFrame, max_broadcast: int = MAX_BROADCAST_GRAMS):
        self.table, self.broadcast = table, None
        if table.count() <= max_broadcast:
            rows = table.toArrow()
            gram, logp = rows["gram"].to_numpy(), rows["logp"].to_numpy()
            order = np.argsort(gram)
            self.broadcast = table.sparkSession.sparkContext.broadcast((gram[order], logp[order]))


def perplexities(docs: DataFrame, model: Model, text: str, keep: list[str] | None) -> DataFrame:
    """Add ``perplexity``; null for a text of fewer than ``ORDER`` bytes."""
    if model.broadcast is None:
        return _joined_perplexities(docs, model.table, text, keep)
    table = model.broadcast

    def prepare():
        known, logp = table.value

        def measure(column: pa.Array) -> list:
            out = []
            for block in T.blocks(column):
                gram, whole = grams(block)
                value, n = np.zeros(len(block.data), np.float32), np.zeros(len(block.data), np.int8)
                own, at = np.unique(gram[whole], return_inverse=True)
                value[:len(gram)][whole], n[:len(gram)] = logp[np.searchsorted(known, own)][at], whole
                n = T.per_row(n, block.offsets)
                mean = T.per_row(value, block.offsets) / np.maximum(n, 1)
                out.append(np.where(n > 0, np.exp(-mean), np.nan))
            return [pa.array(np.concatenate(out or [np.zeros(0)]), from_pandas=True)]
        return measure

    return T.add_columns(docs, text, "perplexity double", prepare, keep)


def _joined_perplexities(docs: DataFrame, table: DataFrame, text: str, keep: list[str] | None) -> DataFrame:
    """``perplexities`` by a shuffle of every document's n-grams; equal texts share their digest and so their result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column(1), 1):
                gram, whole = grams(block)
                own, n = np.unique(gram[whole], return_counts=True)
                digest = pa.repeat(batch.column(0)[block.first], len(own))
                yield pa.RecordBatch.from_arrays([digest, pa.array(own), pa.array(n)], names=["digest", "gram", "n"])

    digest = F.unhex(F.md5(T.quoted(docs, text).cast("string").cast("binary")))
    own = docs.select(digest.alias("digest"), T.quoted(docs, text).cast("string").alias("text")).mapInArrow(count, "digest binary, gram long, n long")
    scores = (own.join(table, "gram").groupBy(F.col("digest").alias("__scored"))
              .agg(F.exp(-F.sum(F.col("n") * F.col("logp")) / F.sum("n")).alias("perplexity")))
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "perplexity"]
    return (docs.select(*(T.quoted(docs, c) for c in kept), digest.alias("__digest"))
            .join(scores, F.col("__digest") == F.col("__scored"), "left").drop("__digest", "__scored"))


def perplexity_filter(docs: DataFrame, labels: DataFrame, text: str = "text", language: str = "lang",
                      reach: float = 6.0, keep: list[str] | None = None) -> DataFrame:
    """Add ``perplexity``, its language's ``max_perplexity`` and ``kept`` to every document.

    Trusted documents are those that ``labels`` rates 1 in ``quality``; a language's limit
    is their third quartile plus ``reach`` times the distance between their quartiles. A
    null language counts as one of its own. Languages without trusted documents take the
    limit over all; with none at all, and for texts too short to score, ``kept`` is true.
    """
    trusted = labelled(docs.select("doc_id", text, language), labels, "quality", 1)
    model = Model(kneser_ney(staged(gram_counts(trusted, text), "grams"), staged(gram_counts(docs, text), "grams")))
    known = staged(perplexities(trusted, model, text, [language]).select("perplexity", F.coalesce(F.col(language), F.lit("")).alias("__lang")), "known")
    quartiles = F.percentile_approx("perplexity", [0.25, 0.75], 10_000)
    limit = (F.col("q")[1] + reach * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.05)))
    limits = known.groupBy("__lang").agg(quartiles.alias("q")).select("__lang", limit.alias("__limit"))
    overall = known.agg(quartiles.alias("q")).select(limit).first()[0]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("max_perplexity", "kept")]
    carried = kept if language in kept else [*kept, language]
    scored = perplexities(docs.drop("max_perplexity", "kept"), model, text, carried)
    scored = scored.join(broadcast_if_small(limits), F.coalesce(F.col(language), F.lit("")) == F.col("__lang"), "left")
    return scored.select(
        *(c for c in scored.columns if c in kept or c == "perplexity"),
        F.coalesce("__limit", F.lit(overall)).alias("max_perplexity"),
        F.coalesce(F.col("perplexity") <= F.coalesce("__limit", F.lit(overall)), F.lit(True)).alias("kept"))
