"""Benchmark decontamination: find benchmark passages inside training documents.

Benchmark texts are cut into windows of consecutive normalised words. The windows' hashes
form a set that every executor holds; documents are scanned once, and each hit is confirmed
word by word. A benchmark too large for one set is handled in parts of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.session import new_folder

WINDOW_WORDS = 10
MAX_SET_BYTES = 32 << 20
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
HITS = "array<struct<first_word:long,last_word:long,start:long,end:long,items:array<string>>>"


class WindowSet(NamedTuple):
    """Windows by number of words: sorted hashes, the words joined, and the items that hold them."""

    hashes: dict[int, np.ndarray]
    words: dict[int, list[bytes]]
    items: dict[int, list[list[str]]]


def normalised(block: T.Block) -> tuple[T.Block, T.Spans]:
    """The block with A-Z in lower case, and its runs of letters, digits and non-ASCII characters."""
    lower = block._replace(data=T.LOWER[block.data])
    return lower, T.spans(lower, WORD_BYTES)


def window_set(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> WindowSet:
    """All windows of the items; an item of fewer words is one window, one without words none."""
    found: dict[int, dict[int, tuple[bytes, set]]] = defaultdict(dict)
    for name, text in items:
        for block in T.blocks(pa.array([text], pa.string())):
            lower, words = normalised(block)
            n = min(size, len(words.starts))
            if not n:
                continue
            hashed, _ = T.windows(T.hashes(lower.data, words), words.row, n)
            for i, h in enumerate(hashed.tolist()):
                joined = _joined(lower.data, words, i, n)
                found[n].setdefault(h, (joined, set()))[1].update([] if name is None else [str(name)])
    order = {n: sorted(by_hash) for n, by_hash in found.items()}
    return WindowSet({n: np.array(h, np.uint64) for n, h in order.items()},
                     {n: [found[n][x][0] for x in h] for n, h in order.items()},
                     {n: [sorted(found[n][x][1]) for x in h] for n, h in order.items()})


def _joined(data: np.ndarray, words: T.Spans, i: int, n: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[i:i + n], words.ends[i:i + n]))


def _hits(block: T.Block, known: WindowSet) -> tuple[np.ndarray, list[list[dict]]]:
    """Words per text, and the merged runs of hit words with the items they come from."""
    lower, words = normalised(block)
    hashed = T.hashes(lower.data, words)
    first_word = np.searchsorted(words.starts, block.offsets[:-1])
    out: list[list[dict]] = [[] for _ in range(block.rows)]
    found = []
    for n, wanted in known.hashes.items():
        window, whole = T.windows(hashed, words.row, n)
        at = np.searchsorted(wanted, window)
        at[at == len(wanted)] = 0
        for i in np.flatnonzero(whole & (wanted[at] == window)).tolist():
            if _joined(lower.data, words, i, n) == known.words[n][at[i]]:
                found.append((i, i + n - 1, known.items[n][at[i]]))
    for first, last, items in sorted(found, key=lambda x: x[:2]):
        row = int(words.row[first])
        runs, base, begin = out[row], int(first_word[row]), int(block.offsets[row])
        if runs and first - base <= runs[-1]["last_word"]:
            run = runs[-1]
            run["items"] = run["items"] | set(items)
            if last - base > run["last_word"]:
                run["last_word"], run["end"] = last - base, int(words.ends[last]) - begin
        else:
            runs.append({"first_word": first - base, "last_word": last - base, "start": int(words.starts[first]) - begin,
                         "end": int(words.ends[last]) - begin, "items": set(items)})
    for runs in out:
        for run in runs:
            run["items"] = sorted(run["items"])
    return np.bincount(words.row, minlength=block.rows), out


def _parts(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple]]:
    part, held = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        part.append((row[0], row[1]))
        held += 60 + 12 * len(row[1] or "")
        if held >= limit:
            yield part
            part, held = [], 0
    yield part


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = WINDOW_WORDS, max_set_bytes: int = MAX_SET_BYTES,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``passages``, the runs of benchmark words, to every document.

    Each passage has its first and last word, its byte range and the items it stems from.
    Null texts have no words and no passages. Benchmark rows that repeat change nothing; a
    null item id still marks words but is not listed. Beyond ``max_set_bytes`` the benchmark
    is searched in parts, and documents are staged in the shared folder between them.
    """
    spark = docs.sparkSession
    carried = docs.columns if keep is None else list(dict.fromkeys([*keep, text]))
    carried = [c for c in carried if c.lower() not in ("n_words", "passages", "__earlier")]
    result = None
    for part in _parts(benchmark, item, item_text, max_set_bytes):
        if result is not None and not part:
            break
        known = spark.sparkContext.broadcast(window_set(part, size))

        def prepare(known=known):
            def measure(column: pa.Array) -> list:
                counts, runs = [np.zeros(0, np.int64)], []
                for block in T.blocks(column):
                    n, found = _hits(block, known.value)
                    counts.append(n)
                    runs += found
                return [np.concatenate(counts), pa.array(runs, _HIT_TYPE)]
            return measure

        if result is None:
            result = T.add_columns(docs, text, f"n_words long, passages {HITS}", prepare, carried)
        else:
            staged = new_folder(spark, "passages")
            result.withColumnRenamed("passages", "__earlier").write.parquet(staged)
            result = T.add_columns(spark.read.parquet(staged), text, f"n_words long, passages {HITS}", prepare)
            result = result.withColumn("passages", F.concat("__earlier", "passages")).drop("__earlier")
    return result if keep is None or text in keep else result.drop(text)


_HIT_TYPE = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()),
                                ("end", pa.int64()), ("items", pa.list_(pa.string()))]))


def hit_words(passages: Column) -> Column:
    """How many words lie in any passage; overlaps count once."""
    return F.size(F.array_distinct(F.flatten(F.transform(passages, lambda p: F.sequence(p["first_word"], p["last_word"])))))


def hit_items(passages: Column) -> Column:
    """The distinct items that passages stem from, sorted as text."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(passages, lambda p: p["items"]))))


def without_passages(docs: DataFrame, text: str = "text", spans_only: bool = False) -> DataFrame:
    """Drop contaminated documents, or with ``spans_only`` cut the passages out of their texts."""
    if not spans_only:
        return docs.filter(F.size("passages") == 0).drop("n_words", "passages")
    raw = F.col(text).cast("binary")
    ordered = F.array_sort(F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").cast("binary").alias("kept"))
    cut = F.aggregate(ordered, start, lambda done, p: F.struct(
        F.greatest(done["at"], p["end"]).alias("at"),
        F.concat(done["kept"], raw.substr((done["at"] + 1).cast("int"), F.greatest(p["start"] - done["at"], F.lit(0)).cast("int")))
        .alias("kept")))
    rest = F.concat(cut["kept"], raw.substr((cut["at"] + 1).cast("int"), F.octet_length(raw)))
    return docs.withColumn(text, F.when(F.size("passages") > 0, rest.cast("string")).otherwise(F.col(text))).drop("n_words", "passages")
