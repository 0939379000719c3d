"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other adds the terms typical of toxic
text. A window that gets shorter with the second dictionary shares its strings. The two
largest relative gains within a document, calibrated on labelled documents held back from
the dictionaries, give the probability of the toxic label.

A window is one word, repeated so that a match with a dictionary shows in the length;
longer runs of letters are cut. Each distinct word is compressed once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nlargest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.labels import labelled

WORD = re.compile(rb"[0-9a-z\x80-\xff]{1,48}")
REPEATS = 3
MAX_GAIN = 30
REMEMBERED_WORDS = 400_000


class ToxicityModel(NamedTuple):
    """The two dictionaries and the probability of the label for each gain from 0 to ``MAX_GAIN``."""

    ordinary: bytes
    toxic: bytes
    probability: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return WORD.findall((text or "").lower().encode("utf-8", "replace"))


class Gains:
    """By word, how much of its compressed length the toxic dictionary saves, in thirtieths."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(ordinary), self._compressor(ordinary if not toxic else toxic)]
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=16, hash_log=15, chain_log=15, search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0)
        dictionary = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def of(self, word: bytes) -> int:
        gain = self.known.get(word)
        if gain is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            window = (b" " + word) * REPEATS
            plain, toxic = (len(c.compress(window)) for c in self.compressors)
            gain = self.known[word] = 30 * (plain - toxic) // plain
        return gain

    def best(self, text: str | None) -> int:
        """The two largest gains of distinct words in a text together, from 0 to ``MAX_GAIN``."""
        return min(max(sum(nlargest(2, map(self.of, set(words_of(text))))), 0), MAX_GAIN) if text else 0


def _sample(docs: DataFrame, labels: DataFrame, toxic: int, size: int) -> DataFrame:
    ids = labels.filter((F.col("toxic") == toxic) & F.col("doc_id").isNotNull())
    chosen = ids.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return labelled(docs, chosen, "toxic")


def _terms(sample: DataFrame, text: str) -> DataFrame:
    """Per word, distinct preceding words in toxic and in ordinary documents, and its frequency.

    Preceding words are counted rather than documents, because copies of one document
    repeat its words next to the same neighbours.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_value, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text_value)
                seen = list(set(zip(words, [b"", *words])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in seen], pa.binary()), pa.array([b for _, b in seen], pa.binary()),
                     pa.array([label] * len(seen), pa.int32())], names=["word", "before", "label"])

    rows = sample.select(F.col(text).cast("string"), "label").mapInArrow(pairs, "word binary, before binary, label int")
    return (rows.groupBy("word", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("all_toxic"))
            .groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("all_toxic")).alias("in_ordinary")))


def _trained(words: list[bytes], size: int) -> bytes:
    """The most useful strings of the words, by zstandard's trainer; the words themselves if they are too few."""
    samples = [b"".join(words[i::len(words) // 8 + 1]) for i in range(len(words) // 8 + 1)]
    try:
        return zstandard.train_dictionary(5 * size, samples, k=64, d=8).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(reversed(words))[-size:]


def train(docs: DataFrame, labels: DataFrame, text: str = "text", sample: int = 4000, contrast: float = 15.0,
          toxic_bytes: int = 8192, ordinary_bytes: int = 6000) -> ToxicityModel:
    """Fit dictionaries and calibration on labelled documents.

    At most ``sample`` documents of each label are read, those whose id hashes lowest: half
    for the dictionaries, half for the calibration. A term is typical of toxic text when it
    has at least three neighbours there and ``contrast`` times its share in ordinary text;
    the best ``toxic_bytes`` of terms are kept. Without labels of both kinds every document
    scores 0.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel(b"", b"", np.zeros(MAX_GAIN + 1))
    parts = _sample(docs, known, 1, sample).unionByName(_sample(docs, known, 0, sample))
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(2))
    fitted, held = parts.filter(half == 0), parts.filter(half == 1)

    sizes = {r["label"]: r["count"] for r in fitted.groupBy("label").count().collect()}
    terms = _terms(fitted, text).persist()
    per_toxic, per_ordinary = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    typical = (terms.filter((F.col("in_toxic") >= 3) & (F.col("in_toxic") / per_toxic
                                                        >= contrast * (F.col("in_ordinary") + 1) / per_ordinary))
               .orderBy(F.desc("in_toxic"), "word").limit(toxic_bytes // 4).collect())
    common = terms.orderBy(F.desc("in_ordinary"), "word").limit(4 * ordinary_bytes).collect()
    terms.unpersist()
    ordinary = _trained([b" " + bytes(r["word"]) for r in common if r["in_ordinary"]], ordinary_bytes)
    toxic = b"".join(b" " + bytes(r["word"]) for r in reversed(typical))[-toxic_bytes:] + ordinary if typical else ordinary

    counts = np.zeros((2, MAX_GAIN + 1))
    for r in top_gains(held, ordinary, toxic, text, ["label"]).groupBy("label", "gain").count().collect():
        counts[r["label"], r["gain"]] = r["count"]
    share = counts * np.array([[total[0]], [total[1]]]) / np.maximum(counts.sum(1, keepdims=True), 1)
    prior = total[1] / (total[0] + total[1])
    at = (share[1] + prior) / (share.sum(0) + 1)
    rising = np.maximum.accumulate(np.where(share.sum(0) > 0, at, 0))
    return ToxicityModel(ordinary, toxic, np.clip(rising, 0, 1))


def top_gains(docs: DataFrame, ordinary: bytes, toxic: bytes, text: str, keep: list[str] | None) -> DataFrame:
    """Add the sum of each document's two largest gains as ``gain``."""
    def prepare():
        gains = Gains(ordinary, toxic)
        return lambda column: [np.fromiter((gains.best(x.as_py()) for x in column), np.int64, len(column))]

    return T.add_columns(docs, text, "gain long", prepare, keep)


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7,
             keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (probability of the toxic label) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts have no gain and take the lowest score.
    """
    def prepare():
        gains = Gains(model.ordinary, model.toxic)

        def measure(column: pa.Array) -> list:
            top = np.fromiter((gains.best(x.as_py()) for x in column), np.int64, len(column))
            score = model.probability[top]
            return [score, pa.array((score >= threshold).astype(np.int32))]
        return measure

    return T.add_columns(docs, text, "score double, predicted int", prepare, keep)
