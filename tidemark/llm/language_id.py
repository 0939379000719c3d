"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary n-gram classifier tells
the languages with a 1 from those with a 0: its weights are log ratios of hashed byte
n-gram shares, counted over all learning documents with equal weight per language. A
document takes the language whose codeword costs least under the classifiers' margins,
each weighted by how well its two sides separate. Several wrong bits can so be put right.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T

NGRAM_BYTES = 3
BUCKET_BITS = 14
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, their codewords of -1 and 1, and per bit the bucket weights and its reliability."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language: all distinct splits up to six languages, else seeded random ones."""
    if n <= 6:
        splits = range(1, max(2 ** (n - 1), 2))
        bits = np.array([[(s >> i) & 1 for s in splits] for i in range(n)])
    else:
        draw = np.random.Generator(np.random.PCG64(11))
        bits = draw.integers(0, 2, (n, 16 * int(np.ceil(np.log2(n)))))
        bits = bits[:, (bits.min(0) == 0) & (bits.max(0) == 1)]
    return np.where(bits > 0, 1, -1)


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every document that has a text and a language. At most one count per
    language and bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for block in T.blocks(batch.column(0)):
                bucket, whole = T.byte_ngrams(block, NGRAM_BYTES, BUCKET_BITS, T.LOWER)
                for i in range(block.rows):
                    part = slice(block.offsets[i], block.offsets[i + 1])
                    totals[languages[block.first + i]] += np.bincount(bucket[part][whole[part]], minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             names=["lang", "bucket", "n"])

    rows = (docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
            .select(F.col(text).cast("string"), F.col(language).cast("string"))
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(rows["lang"].to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    if languages:
        counts[np.searchsorted(languages, names), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    share = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 0))
    weights = np.zeros((code.shape[1], 1 << BUCKET_BITS), np.float32)
    reliability = np.ones(code.shape[1])
    for b in range(code.shape[1] if len(languages) > 1 else 0):
        one, zero = share[code[:, b] > 0].mean(0), share[code[:, b] < 0].mean(0)
        weights[b] = np.log(one / zero)
        reliability[b] = ((one - zero) * weights[b]).sum() / 2
    return LanguageModel(languages, code, weights, reliability)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document the cheapest language's index, its probability, and the lead over the next."""
    scaled = 4 * margins / np.maximum(model.reliability, 1e-9)
    loss = np.log1p(np.exp(-np.clip(scaled[:, None, :] * model.codewords[None], -50, 50)))
    cost = (loss * model.reliability).sum(2) / model.reliability.sum()
    likely = np.exp(-4 * (cost - cost.min(1, keepdims=True)))
    likely /= likely.sum(1, keepdims=True)
    ranked = np.sort(likely, 1)
    lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
    return cost.argmin(1), ranked[:, -1], lead


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_lead: float = 0.2,
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every document.

    A null text, or one without any letter, gets ``und`` with score 0, and so does every
    text when the model knows no language. ``ambiguous`` marks texts whose best language
    leads the next by less than ``min_lead``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ascii_letter = np.zeros(256, bool)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = True

    def prepare():
        m = shared.value
        by_bucket = np.ascontiguousarray(m.weights.T)

        def measure(column: pa.Array) -> list:
            names, scores, unclear = [], [], []
            for block in T.blocks(column):
                bucket, whole = T.byte_ngrams(block, NGRAM_BYTES, BUCKET_BITS, T.LOWER)
                lettered = T.per_row(ascii_letter[block.data], block.offsets) > 0
                for i in np.flatnonzero(~lettered):
                    raw = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()
                    lettered[i] = any(map(str.isalpha, raw.decode("utf-8", "replace")))
                if not m.languages:
                    lettered[:] = False
                margins = np.zeros((block.rows, len(m.reliability)))
                for i in np.flatnonzero(lettered):
                    part = slice(block.offsets[i], block.offsets[i + 1])
                    own = np.bincount(bucket[part][whole[part]], minlength=1 << BUCKET_BITS)
                    margins[i] = own @ by_bucket / max(own.sum(), 1)
                if m.languages:
                    best, score, lead = decode(m, margins)
                else:
                    best, score, lead = (np.zeros(block.rows, int), *np.zeros((2, block.rows)))
                names += [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, score, 0.0))
                unclear.append(lettered & (lead < min_lead))
            return [pa.array(names, pa.string()), np.concatenate(scores or [np.zeros(0)]),
                    np.concatenate(unclear or [np.zeros(0, bool)])]
        return measure

    return T.add_columns(docs, text, "lang_pred string, score double, ambiguous boolean", prepare, keep)
