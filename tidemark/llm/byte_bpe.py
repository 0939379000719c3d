"""Byte-level BPE encoding and decoding from a file of token ranks.

A piece of text starts as its bytes. The pair of neighbouring tokens with the lowest rank,
the leftmost of equals, merges until no pair has a rank. A segment tree over the byte
positions holds the minimum of (rank, position), so the next merge is at its root, and a
merge changes three leaves: its own pair, the one before it, and the swallowed one. Trees of
many pieces of similar length are kept side by side in arrays and advance together.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import text as T
from tidemark.llm.pieces import PieceEncoder, ids_array, tokenizer_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
_NONE = np.int64(2**62)
_LEAVES_AT_ONCE = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranked[i] for i in range(len(ranked))]


class BytePairs:
    """Encoder and decoder for one vocabulary, given as tokens in order of rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        merges = sorted((rank[t[:i]] << 32 | rank[t[i:]], r) for r, t in enumerate(tokens)
                        for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank)
        self.pairs = np.array([p for p, _ in merges] or [-1], np.int64)
        self.merged = np.array([r for _, r in merges] or [0], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE >> 32)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        raw = [p.encode("utf-8") for p in pieces]
        out: list[bytes] = [b""] * len(raw)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            by_size.setdefault(max(len(piece) - 1, 1).bit_length(), []).append(i)
        for bits, members in by_size.items():
            at_once = max(_LEAVES_AT_ONCE >> bits, 1)
            for start in range(0, len(members), at_once):
                part = members[start:start + at_once]
                for i, ids in zip(part, self._merge([raw[i] for i in part], 1 << bits)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        n, depth = len(pieces), width.bit_length() - 1
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        held = np.arange(width) < sizes[:, None]
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width][held] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        row, at = np.nonzero(held[:, 1:])
        tree[row, width + at] = self._rank(token[row, at], token[row, at + 1]) << 32 | at
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        live = np.arange(n)
        while True:
            best = tree[live, 1]
            live, best = live[best < _NONE], best[best < _NONE]
            if not len(live):
                break
            at = best & 0xFFFFFFFF
            swallowed = after[live, at]
            following, previous = after[live, swallowed], before[live, at]
            token[live, at] = best >> 32
            token[live, swallowed] = -1
            after[live, at] = following
            before[live, np.minimum(following, width)] = at
            right = token[live, np.minimum(following, width)]
            left = token[live, np.maximum(previous, 0)]
            pair_after = np.where(right >= 0, self._rank(best >> 32, right) << 32 | at, _NONE)
            pair_before = np.where(previous >= 0, self._rank(left, best >> 32) << 32 | np.maximum(previous, 0), _NONE)
            tree[live, width + swallowed] = _NONE
            tree[live, width + at] = np.minimum(pair_after, _NONE)
            first = previous < 0
            tree[live, np.where(first, 0, width + previous)] = np.minimum(pair_before, _NONE)
            for level in range(1, depth + 1):
                for leaf in (swallowed, at, np.where(first, at, previous)):
                    node = (width + leaf) >> level
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        kept = token[:, :width] >= 0
        ids = token[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def decode(self, raw_ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids_array(raw_ids).tolist()))


def encode_documents(docs: DataFrame, text: str = "text", folder: str | None = None, rank_file: str = RANK_FILE,
                     with_ids: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and add both sides' sizes and digests.

    New columns: ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids), ``decoded_sha256``
    and, unless ``with_ids`` is off, ``token_ids``. Null texts count as empty: no ids.
    Special tokens' names inside a text are ordinary text.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_folder(folder), rank_file)))

    def prepare():
        pairs = BytePairs(tokens.value)
        encoder = PieceEncoder(pairs.encode_pieces)

        def measure(column: pa.Array) -> list:
            n, ids_digest, text_digest, ids = [], [], [], []
            for raw in encoder.texts(column):
                n.append(len(raw) // 4)
                ids_digest.append(hashlib.sha256(raw).hexdigest())
                text_digest.append(hashlib.sha256(pairs.decode(raw)).hexdigest())
                if with_ids:
                    ids.append(ids_array(raw).astype(np.int32))
            return [pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string()),
                    *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])]
        return measure

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return T.add_columns(docs, text, fields, prepare, keep)
