"""Token ids in raw binary files with a minimal perfect hash index from document keys.

A shard file holds the ids of documents in ascending key order, each an unsigned
little-endian integer, every document closed by the end id, and then a footer: per
document its key (8 bytes) and number of ids with the end id (8 bytes), the number of
documents (8 bytes), and the end id once more. Shards are written and read by Spark, so
they can lie in any store that it reaches.

The index spreads keys over buckets. In each bucket, a minimal perfect hash gives every key
its own slot, and the slot holds a fingerprint of the key, the shard, the byte offset and
the length. A lookup is one bucket, one seed and one slot, whatever the number of documents.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import text as T
from tidemark.llm.pieces import PieceEncoder, ids_array, tokenizer_folder
from tidemark.operators.joins import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARD_TEXT_BYTES = 16 << 20
BUCKET_KEYS = 2048
GROUP_KEYS = 4
WORDS_IN_A_ROW = 1000
_PLAIN_WORD = re.compile(" [A-Za-z]+").fullmatch
INDEX_FIELDS = ["bucket", "seeds", "fingerprints", "shards", "offsets", "lengths"]
INDEX_TYPES = ["long", "array<int>", "array<int>", "array<int>", "array<long>", "array<long>"]


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _piece_ids(tokenizer: Tokenizer):
    """Ids of pieces; plain words are encoded many in a row, which splits between them, and then cut apart."""
    byte_length = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        byte_length[i] = len(token)     # byte-level vocabularies write each byte as one character

    def encode(pieces: list[str]) -> list[bytes]:
        out = dict.fromkeys(pieces, b"")
        words = [p for p in pieces if _PLAIN_WORD(p)]
        for start in range(0, len(words), WORDS_IN_A_ROW):
            part = words[start:start + WORDS_IN_A_ROW]
            ids = np.array(tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(byte_length[ids]), np.cumsum(list(map(len, part)))) + 1
            raw, stops = ids.tobytes(), (4 * ends).tolist()
            out.update(zip(part, (raw[a:b] for a, b in zip([0, *stops], stops))))
        others = [p for p in pieces if not _PLAIN_WORD(p)]
        out.update(zip(others, (struct.pack(f"<{len(e)}I", *e.ids) for e in tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        return list(out.values())
    return encode


def write_shards(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", folder: str | None = None,
                 tokenizer_file: str = TOKENIZER_FILE, end_id: int = END_ID, shard_text_bytes: int = SHARD_TEXT_BYTES) -> np.dtype:
    """Encode every text and write the shards to ``path``; returns the type of the stored ids.

    Documents are range-partitioned by key while they are still text. Null texts hold the
    end id alone. Special tokens' names inside a text are ordinary text.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_folder(folder), tokenizer_file), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    stored = _id_type(Tokenizer.from_str(definition.value).get_vocab_size())
    end = np.array([end_id], stored).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task per core; more threads would only take memory
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True
        encoder, keys, lengths = PieceEncoder(_piece_ids(tokenizer)), [], []
        for batch in batches:
            keys += batch.column(0).to_pylist()
            held, size = [], 0
            for raw in encoder.texts(batch.column(1)):
                held.append(ids_array(raw).astype(stored).tobytes())
                lengths.append(len(raw) // 4 + 1)
                size += len(raw)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["ids"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["ids"])
        footer = np.array([keys, lengths], "<i8").T.tobytes() + np.array([len(keys)], "<i8").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([footer], pa.binary())], names=["ids"])

    usable = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (usable.repartitionByRange(int(total // shard_text_bytes) + 1, "key").sortWithinPartitions("key")
     .mapInArrow(encode, "ids binary").select(F.col("ids").cast("string").alias("value"))
     .write.option("lineSep", end.decode("latin-1")).text(path))
    return stored


def _read_footer(content: bytes, stored: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Keys and numbers of ids of the documents in a shard."""
    stop = len(content) - stored.itemsize
    n = int(np.frombuffer(content, "<i8", 1, stop - 8)[0])
    both = np.frombuffer(content, "<i8", 2 * n, stop - 8 - 16 * n).reshape(n, 2)
    return both[:, 0], both[:, 1]


def _shards(spark: SparkSession, path: str) -> DataFrame:
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(number.alias("shard"), "content")


def read_payloads(spark: SparkSession, path: str, stored: np.dtype) -> DataFrame:
    """Every stored document from the files: ``key, shard, offset, n_tokens, ids_crc32``.

    The checksum covers the ids, end id included, as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                keys, lengths = _read_footer(content, stored)
                ids = np.frombuffer(content, stored, int(lengths.sum()))
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), shard, np.int32)), pa.array((ends - lengths) * stored.itemsize),
                     pa.array(lengths), pa.array(sums, pa.int64())], names=["key", "shard", "offset", "n_tokens", "ids_crc32"])

    return _shards(spark, path).mapInArrow(read, "key long, shard int, offset long, n_tokens long, ids_crc32 long")


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return T.mix(keys.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))


def _slots(h: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (T.mix(h + seeds.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(n)).astype(np.int64)


def perfect_seeds(h: np.ndarray) -> np.ndarray:
    """A seed per group of distinct hashes such that all land in different slots, leaving none empty."""
    n, groups = len(h), -(-len(h) // GROUP_KEYS)
    group = (h % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(groups + 1))
    seeds, free = np.zeros(groups, np.int64), np.ones(n, bool)
    for g in np.argsort(-np.diff(edges), kind="stable").tolist():
        own = h[order[edges[g]:edges[g + 1]]]
        if not len(own):
            break
        start = 0
        while True:
            tried = np.arange(start, start + 256)
            slots = np.sort(_slots(own[None], tried[:, None], n), 1)
            good = np.flatnonzero(free[slots].all(1) & (np.diff(slots, axis=1) > 0).all(1))
            if len(good):
                seeds[g] = tried[good[0]]
                free[slots[good[0]]] = False
                break
            start += 256
    return seeds


def build_index(payloads: DataFrame) -> DataFrame:
    """The index over ``key, shard, offset, n_tokens``: one row per bucket of about ``BUCKET_KEYS`` keys.

    A repeated key leads to its first payload.
    """
    entries = payloads.groupBy("key").agg(F.min(F.struct("shard", "offset", "n_tokens")).alias("at"))
    buckets = max(entries.count() // BUCKET_KEYS, 1)

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        h = _hash_keys(keys)
        seeds = perfect_seeds(h)
        slot = _slots(h, seeds[(h % np.uint64(len(seeds))).astype(np.int64)], len(h))
        order = np.argsort(slot)
        columns = [T.mix(h)[order].astype(np.uint32).view(np.int32)] + [table[c].to_numpy()[order] for c in ("shard", "offset", "n_tokens")]
        return pa.Table.from_arrays([table["bucket"][:1], pa.array([seeds.astype(np.int32)]), *(pa.array([c]) for c in columns)],
                                    names=INDEX_FIELDS)

    return (entries.select(_bucket("key", buckets).alias("bucket"), "key", "at.*").groupBy("bucket")
            .applyInArrow(build, ", ".join(map(" ".join, zip(INDEX_FIELDS, INDEX_TYPES)))).withColumn("buckets", F.lit(buckets)))


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets))


def look_up(keys: DataFrame, index: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, shard, offset, length`` of every distinct key that the index holds.

    A key that was never indexed is refused by its fingerprint, but for one in four billion.
    """
    first = index.select("buckets").first()
    buckets = first[0] if first else 1

    def find(wanted: pa.Table, bucket: pa.Table) -> pa.Table:
        keys = wanted["key"].to_numpy()
        if not bucket.num_rows or not len(keys):
            return pa.Table.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())],
                                        names=["key", "shard", "offset", "length"])
        seeds, marks, shards, offsets, lengths = (bucket[c][0].values.to_numpy() for c in
                                                  ("seeds", "fingerprints", "shards", "offsets", "lengths"))
        h = _hash_keys(keys)
        slot = _slots(h, seeds[(h % np.uint64(len(seeds))).astype(np.int64)], len(marks))
        held = marks[slot] == T.mix(h).astype(np.uint32).view(np.int32)
        keys, slot = keys[held], slot[held]
        return pa.Table.from_arrays([pa.array(keys), pa.array(shards[slot]), pa.array(offsets[slot]), pa.array(lengths[slot])],
                                    names=["key", "shard", "offset", "length"])

    wanted = (keys.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key")).distinct()
              .withColumn("bucket", _bucket("key", buckets)))
    return (wanted.groupBy("bucket").cogroup(index.drop("buckets").groupBy("bucket"))
            .applyInArrow(find, "key long, shard int, offset long, length long"))


def read_ids(spark: SparkSession, path: str, located: DataFrame, stored: np.dtype) -> DataFrame:
    """The ids, end id included, of looked-up documents: ``key, token_ids``, read from their shards."""
    by_shard = located.groupBy("shard").agg(F.collect_list(F.struct("key", "offset", "length")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                content = content.as_py()
                ids = [np.frombuffer(content, stored, w["length"], w["offset"]).astype(np.int32) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array([w["key"] for w in wanted], pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["key", "token_ids"])

    return _shards(spark, path).join(by_shard, "shard").select("content", "wanted").mapInArrow(cut, "key long, token_ids array<int>")


def token_table(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Write the documents to ``path``, index them, and read every document back through the index.

    Returns ``key`` under its own name, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``. Rows with a null key are not written; a repeated key
    is returned once.
    """
    spark = docs.sparkSession
    stored = write_shards(docs, path, text, key, folder)
    found = read_payloads(spark, path, stored)
    found.write.parquet(f"{path}-entries")
    entries = spark.read.parquet(f"{path}-entries")
    build_index(entries).write.parquet(f"{path}-index")
    located = look_up(docs, spark.read.parquet(f"{path}-index"), key)

    totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    return (entries.join(located.select("shard", "offset", F.col("key").alias("found")), ["shard", "offset"])
            .filter(F.col("found") == F.col("key")).join(broadcast_if_small(starts), "shard")
            .select(F.col("key").alias(key), (F.col("shard_start") + F.col("offset") / stored.itemsize).cast("long").alias("start"),
                    "n_tokens", "ids_crc32"))
