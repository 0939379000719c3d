"""Vectorised word and n-gram work on the UTF-8 bytes of many texts at once.

Texts arrive as Arrow columns. They are handled in blocks of about 256 KB, so
memory stays bounded whatever the batch size; a single longer text is one block.
Word boundaries are ASCII characters, so byte positions never split a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

BLOCK_BYTES = 1 << 18
#: Text whose results are held at once; an Arrow batch can be many times as large.
OUTPUT_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Consecutive texts: their bytes, where each begins, and the first one's row."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte ranges in a block with the text each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in order; null counts as empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, index, content = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def spans(block: Block, inside: np.ndarray) -> Spans:
    """Longest runs of bytes for which ``inside`` holds, never across two texts."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    held = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin, stop = held.copy(), held.copy()
    begin[1:] &= ~held[:-1] | edge[1:-1]
    stop[:-1] &= ~held[1:] | edge[1:-1]
    starts = np.flatnonzero(begin)
    return Spans(starts, np.flatnonzero(stop) + 1, np.searchsorted(offsets, starts, "right") - 1)


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashes(data: np.ndarray, found: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
    if not len(found.starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[found.ends] - total[found.starts]) * _power(_INVERSE, len(data))[found.starts])


def windows(h: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words, and whether they lie in one text."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    joined = np.zeros(n, np.uint64)
    for j in range(size):
        joined = joined * _WINDOW + h[j:j + n]
    return mix(joined), row[:n] == row[size - 1:]


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values within each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_ngrams(block: Block, size: int, bits: int, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every ``size`` (at most 4) consecutive bytes, and whether they lie in one text.

    ``table`` maps bytes first, for instance to lower case.
    """
    n = len(block.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    wide = (block.data if table is None else table[block.data]).astype(np.uint32)
    joined = wide[:n].copy()
    for j in range(1, size):
        joined = (joined << np.uint32(8)) | wide[j:j + n]
    whole = np.ones(len(block.data), bool)
    for j in range(1, size):
        last = block.offsets[1:] - j
        whole[last[last >= block.offsets[:-1]]] = False
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - bits), whole[:n]


def bucket_counts(block: Block, size: int, bits: int, table: np.ndarray | None = None) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts of the block together."""
    bucket, whole = byte_ngrams(block, size, bits, table)
    return np.bincount(bucket[whole], minlength=1 << bits)


def mean_weight(block: Block, size: int, bits: int, weights: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Mean of ``weights`` over the n-grams of each text; 0 for a text without any."""
    bucket, whole = byte_ngrams(block, size, bits, table)
    value, count = np.zeros(len(block.data), np.float32), np.zeros(len(block.data), np.int8)
    value[:len(bucket)], count[:len(bucket)] = weights[bucket] * whole, whole
    return per_row(value, block.offsets) / np.maximum(per_row(count, block.offsets), 1)


def add_columns(docs: DataFrame, text: str, fields: str, prepare: Callable[[], Callable[[pa.Array], list]],
                keep: list[str] | None = None) -> DataFrame:
    """Add columns that Python computes from a text column, a block of an Arrow batch at a time.

    ``fields`` is a schema string. ``prepare`` runs once per task and returns the
    function from a batch's texts to one sequence per new column. ``keep`` names the
    input columns to carry over (all by default); one with a new column's name is replaced.
    Texts that are carried over anyway are handed to Python once, not twice.
    """
    added = StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in kept] + list(added))
    carried = text in kept and docs.schema[text].dataType == StringType()
    source = docs.select(*(quoted(docs, c) for c in kept), *([] if carried else [quoted(docs, text).cast("string").alias("__text")]))
    n_kept, at = len(kept), kept.index(text) if carried else len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for whole in batches:
            for block in blocks(whole.column(at), OUTPUT_BYTES):
                batch = whole.slice(block.first, block.rows)
                columns = [batch.column(i) for i in range(n_kept)]
                new_columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(batch.column(at))]
                yield pa.RecordBatch.from_arrays(columns + new_columns, names=schema.names)

    return source.mapInArrow(run, schema)


def quoted(df: DataFrame, name: str):
    """A column by its exact name, dots included."""
    return df[f"`{name.replace('`', '``')}`"]
