"""Quality rules: fixed text rules plus a likelihood ratio between trusted and raw text.

Byte n-grams are hashed into a fixed number of buckets. Two multinomials are counted
over the whole corpus, one over trusted documents and one over all. A document's score
is the mean log ratio of its n-grams; documents far below the usual scores of trusted
text are dropped. Markup debris, shouting and symbol noise score low, because trusted
text hardly has their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.labels import labelled

NGRAM_BYTES = 4
BUCKET_BITS = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10


def bucket_totals(docs: DataFrame, text: str = "text", size: int = NGRAM_BYTES, bits: int = BUCKET_BITS) -> np.ndarray:
    """Counts of all n-gram buckets over all documents; at most ``2**bits`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for block in T.blocks(batch.column(0)):
                total += T.bucket_counts(block, size, bits)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(1 << bits)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def log_ratio(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, log of its smoothed share of trusted text over that of raw text."""
    return (np.log((trusted + 1) / (trusted.sum() + len(trusted)))
            - np.log((raw + 1) / (raw.sum() + len(raw)))).astype(np.float32)


def lower_fence(scores: DataFrame, column: str, reach: float) -> float:
    """First quartile less ``reach`` times the distance between the quartiles."""
    low, high = scores.agg(F.percentile_approx(column, [0.25, 0.75], 10_000)).first()[0] or (0.0, 0.0)
    return low - reach * max(high - low, 0.01)


def text_rules(block: T.Block) -> list[np.ndarray]:
    """Words, word characters, symbols, repeated lines and words in repeated 5-word windows."""
    words = T.spans(block, T.NOT_SPACE)
    n_words = np.bincount(words.row, minlength=block.rows)
    characters = T.per_row(T.NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80), block.offsets)
    symbols = T.per_row(SYMBOLS[block.data], block.offsets)

    lines = T.spans(block, ~NEWLINE)
    filled = np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(block.data)))) > 0
    lines = T.Spans(lines.starts[filled], lines.ends[filled], lines.row[filled])
    salt = T.mix(np.arange(1, block.rows + 1, dtype=np.uint64))
    _, first = np.unique(T.hashes(block.data, lines) ^ salt[lines.row], return_index=True)
    repeated_lines = np.bincount(lines.row, minlength=block.rows) - np.bincount(lines.row[first], minlength=block.rows)

    window, whole = T.windows(T.hashes(block.data, words), words.row, 5)
    at = np.flatnonzero(whole)
    _, which, often = np.unique(window[at] ^ salt[words.row[at]], return_inverse=True, return_counts=True)
    again = at[often[which] > 1]
    n = len(words.row)
    depth = np.bincount(again, minlength=n + 1) - np.bincount(again + 5, minlength=n + 1)
    covered = np.cumsum(depth[:n]) > 0
    return [n_words, characters, symbols, repeated_lines, np.bincount(words.row[covered], minlength=block.rows)]


def quality_rules(docs: DataFrame, labels: DataFrame, text: str = "text", reach: float = 6.0,
                  keep: list[str] | None = None) -> DataFrame:
    """Add rule counts, the likelihood-ratio score and the verdict ``kept`` to every document.

    New columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed``, ``quality_score`` and ``kept``. Trusted text is what ``labels`` rates
    1 in ``quality``. Null text has no words and fails the base rules, like any text under
    ten words. Without trusted documents only the base rules decide. ``reach`` sets how far
    below trusted scores a document may lie, in distances between their quartiles.
    """
    trusted = labelled(docs.select("doc_id", text), labels, "quality", 1)
    target = bucket_totals(trusted, text)
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio(target, bucket_totals(docs, text)))

    def score_only():
        def measure(column: pa.Array) -> list:
            return [np.concatenate([T.mean_weight(b, NGRAM_BYTES, BUCKET_BITS, ratio.value) for b in T.blocks(column)]
                                   or [np.zeros(0)])]
        return measure

    def all_rules():
        def measure(column: pa.Array) -> list:
            parts = [text_rules(b) + [T.mean_weight(b, NGRAM_BYTES, BUCKET_BITS, ratio.value)]
                     for b in T.blocks(column)]
            n, *rest, score = ([np.concatenate(x) for x in zip(*parts)] if parts
                               else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)])
            return [n, *rest, score]
        return measure

    fence = (lower_fence(T.add_columns(trusted, text, "quality_score double", score_only, keep=[]), "quality_score", reach)
             if target.any() else float("-inf"))
    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "quality_score double")
    scored = T.add_columns(docs.drop("base_failed", "kept"), text, fields, all_rules,
                           keep and [c for c in keep if c.lower() not in ("base_failed", "kept")])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= F.lit(fence))))
