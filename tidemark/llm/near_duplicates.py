"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has one 16-bit symbol per hash
function; two signatures differ in about the share of symbols by which their sets differ.
The symbols are cut into chunks. By the pigeonhole principle, signatures that differ in
fewer than ``2 * CHUNKS`` symbols have a chunk with at most one difference, so indexing
each chunk with each single symbol left out finds every such pair. At a similarity of 0.8
a pair escapes all chunks with a probability of about two in a million.

Documents with equal sets are merged first. Within an index entry every document is
compared with the smallest one, then with others drawn by hash while that still joins many
components; what is left in separate components is compared across them, unless the
documents have too few shingles in common with any others to reach the similarity, or their
sketches differ too much. A sketch has one bit per bucket of shingles, set where the bucket
holds an odd number of them, so two sets differ in at least as many shingles as their
sketches do in bits. So groups of copies, and documents that almost resemble them, need a few
comparisons each, not one per pair, and no link is lost. Every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.components import components, staged
from tidemark.operators.joins import broadcast_if_small

CHUNKS = 10
CHUNK_SYMBOLS = 5
_HASHES = CHUNKS * CHUNK_SYMBOLS
#: 1,024 bits: sets of up to about 2,000 shingles are told apart well; fuller sketches only exclude fewer pairs.
SKETCH_LONGS = 16
_FACTORS = np.random.Generator(np.random.PCG64(23)).integers(1, 2**63, _HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: T.Block, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data = T.LOWER[block.data]
    words = T.spans(block, T.NOT_SPACE)
    hashed = T.hashes(data, words)
    window, _ = T.windows(hashed, words.row, size)
    first = np.searchsorted(words.row, np.arange(block.rows + 1))
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            out.append(np.unique(window[begin:end - size + 1]))
        elif end > begin:
            out.append(T.windows(hashed[begin:end], words.row[begin:end], end - begin)[0])
        else:
            out.append(hashed[:0])
    return out


def signature(shingles: np.ndarray) -> bytes:
    """The 16-bit symbols of a set's MinHash values; empty for an empty set."""
    if not len(shingles):
        return b""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i:i + 4096, None] * _FACTORS).min(0), out=least)
    return T.mix(least).astype(np.uint16).tobytes()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For every bucket of shingles one bit: whether their number is odd."""
    bucket = (shingles >> np.uint64(20)) % np.uint64(64 * SKETCH_LONGS)
    odd = np.bincount(bucket.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, going by their sizes and sketches."""
    different = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    return (100 + percent) * different <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def _set_hash(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(dtype=np.uint64), T.mix(shingles).sum(dtype=np.uint64)], np.uint64).tobytes()


def _index_keys(docs: DataFrame) -> DataFrame:
    """One row per document, chunk and left-out symbol: ``entry, node, size``."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.arange(_HASHES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                raw = b"".join(batch.column(2).to_pylist())
                symbols = np.frombuffer(raw, np.uint16).astype(np.uint64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
                entry = np.zeros((len(symbols), CHUNKS, CHUNK_SYMBOLS), np.uint64)
                for out in range(CHUNK_SYMBOLS):
                    for i in (i for i in range(CHUNK_SYMBOLS) if i != out):
                        entry[:, :, out] = (entry[:, :, out] << np.uint64(16)) | symbols[:, :, i]
                entry = T.mix(T.mix(entry.reshape(-1, _HASHES)) + kind).view(np.int64).ravel()
                node, size = (np.repeat(batch.column(i).to_numpy(), _HASHES) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(node), pa.array(size)], names=["entry", "node", "size"])

    return docs.select("node", "size", "signature").mapInArrow(keys, "entry long, node long, size long")


def _sets(nodes: DataFrame, docs: DataFrame, text: str, words: int) -> DataFrame:
    """``doc_id, shingles`` of the documents whose ids are in the only column of ``nodes``."""
    def prepare():
        def measure(column: pa.Array) -> list:
            sets = [s.view(np.int64) for block in T.blocks(column) for s in shingle_sets(block, words)]
            return [pa.array(sets, pa.list_(pa.int64()))]
        return measure

    ids = nodes.toDF("__node").distinct()
    texts = docs.join(broadcast_if_small(ids), docs["doc_id"] == F.col("__node"), "left_semi")
    return staged(T.add_columns(texts.select("doc_id", text), text, "shingles array<long>", prepare, ["doc_id"]), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = _sets(pairs.select("a").union(pairs.select("b")), docs, text, words)
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(a, "a").join(b, "b")
            .filter(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"))


def _shared_shingles(nodes: DataFrame, docs: DataFrame, text: str, words: int) -> DataFrame:
    """``node, shared``: how many shingles of each document any other of them has too."""
    one = _sets(nodes, docs, text, words).select(F.col("doc_id").alias("node"), F.explode("shingles").alias("shingle"))
    common = one.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shingle")
    return one.join(common, "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("shared"))


def near_duplicates(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a similarity of at least ``percent``, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable) and ``kept`` (true for that smallest one). Null, empty and blank
    texts have no shingles and link with nothing. Rows that repeat an id count as one document.
    A row with a null id links with nothing and is kept. ``percent`` must be 80 or more for
    the stated recall.
    """
    def prepare():
        def measure(column: pa.Array) -> list:
            sets = [s for block in T.blocks(column) for s in shingle_sets(block, words)]
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_hash, sets), pa.binary()),
                    pa.array(map(signature, sets), pa.binary()), pa.array(map(sketch, sets), pa.list_(pa.int64()))]
        return measure

    own = staged(T.add_columns(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text), text,
                               "size long, content binary, signature binary, sketch array<long>", prepare, ["doc_id"]), "signatures")
    usable = own.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
    classes = usable.groupBy("content", "size").agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("signature", "sketch")))
    classes = staged(classes, "classes")

    keys = _index_keys(classes)
    shared = keys.groupBy("entry").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = staged(keys.join(shared.select("entry", "least"), "entry"), "entries")
    first = staged(members.filter(F.col("node") != F.col("least"))
                   .select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), "pairs")
    links = staged(_confirmed(first, docs, text, words, percent), "confirmed")
    roots = components(links)

    def with_root(df: DataFrame, node: str, name: str) -> DataFrame:
        known = roots.select(F.col("node").alias(node), F.col("root").alias(name))
        return df.join(known, node, "left").withColumn(name, F.coalesce(name, node))

    def in_mixed_entries(df: DataFrame) -> DataFrame:
        """Rows of entries that hold several components, with the smallest root there and the number of rows."""
        mixed = (df.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
                 .filter("low < high").drop("high"))
        return df.join(mixed, "entry")

    apart = staged(in_mixed_entries(with_root(members.select("entry", "node", "size"), "node", "root")), "apart")
    shared = _shared_shingles(apart.select("node"), docs, text, words)
    members = staged(apart.select("entry", "node", "size").join(shared, "node")
                     .filter(100 * F.col("shared") >= percent * F.col("size")), "entries")
    tested, work = first, None
    while True:
        apart = staged(in_mixed_entries(with_root(members, "node", "root")), "apart")
        before, (work, rows) = work, apart.filter("root != low").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        if work <= 20 * rows or before is not None and 2 * work > before:
            break
        pivot = apart.groupBy("entry").agg(F.min(F.struct(F.xxhash64("node", F.lit(work)), "node", "root")).alias("p"))
        pairs = (apart.join(pivot, "entry").filter(F.col("root") != F.col("p.root"))
                 .select(F.greatest("node", "p.node").alias("a"), F.least("node", "p.node").alias("b")).distinct())
        pairs = staged(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = tested.unionByName(pairs)
        links = links.unionByName(staged(_confirmed(pairs, docs, text, words, percent), "confirmed"))
        roots = components(links)

    apart = apart.join(classes.select("node", "sketch"), "node")
    left, right = (apart.select("entry", "low", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "shared", "root", "sketch"))) for x in "ab")
    can_link = (100 + percent) * F.least("shared_a", "shared_b") >= percent * (F.col("size_a") + F.col("size_b"))
    second = (left.filter("root_a != low").join(right.drop("low"), "entry")
              .filter((F.col("root_a") != F.col("root_b")) & can_link & _may_link(percent))
              .select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct())
    second = staged(second.join(tested, ["a", "b"], "left_anti"), "pairs")
    if not second.isEmpty():
        roots = components(links.unionByName(_confirmed(second, docs, text, words, percent)))

    named = with_root(classes.select("content", F.col("size").alias("set_size"), "node"), "node", "root")
    result = own.join(named, (own["content"] == named["content"]) & (own["size"] == named["set_size"])
                      & own["doc_id"].isNotNull() & (own["size"] > 0), "left")
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"),
                         F.coalesce(F.col("doc_id") == F.coalesce("root", "doc_id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one, the smallest id, left of each near-duplicate group; repeated ids stay once."""
    dropped = near_duplicates(docs, text, words, percent).filter(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = broadcast_if_small(repeated)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
