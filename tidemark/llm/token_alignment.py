"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers see a space and the text. Where tokens of both end at the same byte there is
a shared cut; between neighbouring cuts lies a group of tokens that cover the same bytes.
Cuts are found by divide and conquer: of each stretch of tokens, the shared end nearest the
middle is located by bisecting the other tokenizer's ends, and both halves are divided in
turn; a stretch without a shared end inside is a group. All stretches of many texts are
divided together, one level at a time.

The two tokens that end at a cut are linked. How often the whole corpus links a pair of ids
tells which tokens correspond to each other.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.pieces import PATTERN, tokenizer_folder
from tidemark.operators.joins import broadcast_if_small

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
STEPS_FROM_MIDDLE = 16


class ByteTokens:
    """A byte-level BPE vocabulary: encodes a text and knows each token's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece vocabulary, which puts the space before the text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_cuts(ends: np.ndarray, other: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the rising ``ends`` also occur in ``other``, as a mask.

    ``last`` holds the positions of each text's last end, where both sides are known to meet.
    """
    def shared(at: np.ndarray) -> np.ndarray:
        return other[np.searchsorted(other, ends[at])] == ends[at]

    cut = np.zeros(len(ends), bool)
    cut[last] = True
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle = (low + high - 1) // 2
        found = np.full(len(low), -1)
        left = np.arange(len(low))
        for step in range(STEPS_FROM_MIDDLE):
            at = middle[left] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (at >= low[left]) & (at < high[left])
            good = inside.copy()
            good[inside] = shared(at[inside])
            found[left[good]] = at[good]
            left = left[~good & ((middle[left] - step // 2 > low[left]) | (middle[left] + step // 2 < high[left] - 1))]
            if not len(left):
                break
        if len(left):       # no shared end near the middle: the whole stretch is searched at once
            size = high[left] - low[left]
            at = np.repeat(low[left] - np.cumsum(size) + size, size) + np.arange(size.sum())
            cut[at[shared(at)]] = True
        split = found >= 0
        cut[found[split]] = True
        low, high = (np.stack(sides, 1).ravel() for sides in ((low[split], found[split] + 1), (found[split], high[split])))
    return cut


def _in_writing_order(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, size_a: int, size_b: int) -> np.ndarray:
    """All ids in the order in which groups are written, as positions in a list of names.

    The list has the ids of the first vocabulary for use inside and at the end of a group, then
    those of the second one.
    """
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    before_a = np.concatenate([[0], np.flatnonzero(cut_b) + 1])[group_a]
    before_b = (np.flatnonzero(cut_a) + 1)[group_b]
    name = np.empty(len(a) + len(b), np.int64)
    name[np.arange(len(a)) + before_a] = a + cut_a * size_a
    name[np.arange(len(b)) + before_b] = b + 2 * size_a + cut_b * size_b
    return name


def align_tokens(docs: DataFrame, text: str = "text", folder: str | None = None, rank_file: str = RANK_FILE,
                 piece_file: str = PIECE_FILE, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_a``, ``n_b`` (tokens of either tokenizer), ``n_groups``, ``groups`` and ``links``.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group. ``links``
    counts each pair of ids that end together in the text (``a, b, n``). A null or empty text has
    no tokens, nor has one that either tokenizer changes, such as one with the character that
    stands for a space. Special tokens' names inside a text are ordinary text.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_folder(folder), rank_file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    with open(os.path.join(tokenizer_folder(folder), piece_file), "rb") as model:
        files = spark.sparkContext.broadcast((ranks, model.read()))
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])

    def prepare():
        first, second = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        size_a, size_b = len(first.tokens), len(second.tokens)
        names = [f"{i}{mark}" for tokens, marks in ((first.tokens, ",|"), (second.tokens, ",;")) for mark in marks for i in range(len(tokens))]

        def align(texts: list[str]) -> tuple[list, list, list, list, pa.Array]:
            ids_a, ids_b = first.encode(texts), second.encode(texts)
            for i, text_value in enumerate(texts):
                raw = b" " + text_value.encode("utf-8")
                if not text_value or any(b"".join(map(side.tokens.__getitem__, ids)) != raw
                                         for side, ids in ((first, ids_a[i]), (second, ids_b[i]))):
                    ids_a[i], ids_b[i] = [], []
            n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
            a, b = (np.fromiter((x for own in ids for x in own), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
            sizes_a, sizes_b = (np.array(list(map(len, side.tokens)))[ids] for side, ids in ((first, a), (second, b)))
            ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
            cut_a = shared_cuts(ends_a, ends_b, np.cumsum(n_a)[n_a > 0] - 1)
            at_b = np.searchsorted(ends_b, ends_a[cut_a])
            cut_b = np.zeros(len(b), bool)
            cut_b[at_b] = True

            row = np.repeat(np.arange(len(texts)), n_a)[cut_a]
            n_groups = np.bincount(row, minlength=len(texts))
            written = list(map(names.__getitem__, _in_writing_order(a, b, cut_a, cut_b, size_a, size_b).tolist()))
            stops = np.cumsum(n_a + n_b).tolist()
            groups = ["".join(written[x:y])[:-1] for x, y in zip([0, *stops], stops)]
            pair, n = np.unique(row << 40 | a[cut_a] << 20 | b[at_b], return_counts=True)
            values = pa.StructArray.from_arrays([pa.array((pair >> 20 & 0xFFFFF).astype(np.int32)), pa.array((pair & 0xFFFFF).astype(np.int32)),
                                                 pa.array(n)], fields=list(link))
            starts = np.searchsorted(pair >> 40, np.arange(len(texts) + 1)).astype(np.int32)
            return n_a.tolist(), n_b.tolist(), n_groups.tolist(), groups, pa.ListArray.from_arrays(pa.array(starts), values)

        def measure(column: pa.Array) -> list:
            parts = [align([x or "" for x in column.slice(block.first, block.rows).to_pylist()]) for block in T.blocks(column)]
            flat = [pa.array([x for part in parts for x in part[i]], kind)
                    for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            return [*flat, pa.concat_arrays([part[4] for part in parts]) if parts else pa.array([], pa.list_(link))]
        return measure

    fields = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:long>>"
    return T.add_columns(docs, text, fields, prepare, keep)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``a, b, linked, best``: how often the corpus links each pair, and whether ``b`` has no more frequent one."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("linked"))
    return counts.withColumn("best", F.col("linked") == F.max("linked").over(Window.partitionBy("b")))


def link_support(aligned: DataFrame, pairs: DataFrame, row: str) -> DataFrame:
    """Per row: ``n_links``, ``n_best`` (links of a best pair) and ``count_sum`` (their corpus-wide counts).

    ``row`` must tell the rows apart. The pairs are broadcast after a row count; beyond its
    limit the links are shuffled instead. Rows without links are left out.
    """
    links = aligned.select(row, F.explode("links").alias("l")).select(row, "l.*")
    n = F.col("n")
    return links.join(broadcast_if_small(pairs), ["a", "b"]).groupBy(row).agg(
        F.sum(n).alias("n_links"), F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"),
        F.sum(n * F.col("linked")).alias("count_sum"))
