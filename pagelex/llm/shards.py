"""Token ids on disk, with an index that finds any document in constant time.

A store is a Parquet folder whose rows are *shards*: runs of documents in
ascending key order. A shard keeps the raw ids of its documents, one after
another as little-endian unsigned 32-bit integers, and an index over their
keys:

* ``levels`` and ``level_bits`` are a minimal perfect hash. Level by level,
  every key is hashed to a bit; a bit hit by one key alone is set and settles
  that key, the others go on to the next level. The number of set bits before
  a key's own bit is its slot, so ``n`` keys fill slots ``0 .. n-1``.
* ``fingerprints`` hold 32 other hash bits of the key in each slot. A key that
  was never stored is told apart by them.
* ``first`` and ``copies`` give, for each slot, the number of the key's first
  document in the shard and how many documents carry the key.

Rows without a key are stored ahead of all others and can't be looked up.
Rows that share a key stay next to each other; a lookup returns all of them.
A null text is stored as an empty one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelex.llm import tokens
from pagelex.llm.workers import prepare, slices

#: Ids after which a shard ends, at the next key.
SHARD_IDS = 1_000_000

SHARD_SCHEMA = ("block int, ids_before bigint, first_key bigint, last_key bigint, n_ids bigint, ids binary, "
                "keys binary, n_unkeyed bigint, lengths binary, levels array<bigint>, level_bits binary, "
                "fingerprints binary, first binary, copies binary")
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well mixed bits of each key (the SplitMix64 finaliser)."""
    x = keys.astype("u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """Minimal perfect hash over the distinct keys of one shard."""

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.rank = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> "KeyIndex":
        levels, bits, left = [], [np.zeros(0, bool)], keys
        while len(left):
            size = len(left) * 3 // 2 + 8
            at = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            left = left[~alone[at]]
        return cls(levels, np.concatenate(bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has a bit for it."""
        found, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            at = base + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[open_[hit]] = self.rank[at[hit]]
            base += size
        return found


def _shard(block: int, before: int, keys: list, ids: list[np.ndarray]) -> dict:
    """One row of the store for documents in key order."""
    unkeyed = sum(k is None for k in keys)
    own = np.array(keys[unkeyed:], "<i8")
    distinct, first, copies = np.unique(own, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slot = index.slots(distinct)
    by_slot = {"fingerprints": _fingerprints(distinct), "first": (first + unkeyed).astype("<u4"),
               "copies": copies.astype("<u4")}
    for name, values in by_slot.items():
        placed = np.empty_like(values)
        placed[slot] = values
        by_slot[name] = placed.tobytes()
    return by_slot | {
        "block": block, "ids_before": before, "n_ids": sum(map(len, ids)), "ids": np.concatenate(ids).tobytes(),
        "first_key": int(own[0]) if len(own) else None, "last_key": int(own[-1]) if len(own) else None,
        "keys": own.tobytes(), "n_unkeyed": unkeyed, "lengths": np.array([len(x) for x in ids], "<i8").tobytes(),
        "levels": index.levels, "level_bits": np.packbits(index.bits).tobytes()}


class Shard:
    """A stored shard, opened for lookups."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], "<u4")
        self.ends = np.cumsum(np.frombuffer(row["lengths"], "<i8"))
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.n_unkeyed = row["n_unkeyed"]
        bits = np.unpackbits(np.frombuffer(row["level_bits"], "u1"), count=sum(row["levels"])).astype(bool)
        self.index = KeyIndex(row["levels"], bits)
        self.fingerprints, self.first, self.copies = (
            np.frombuffer(row[name], "<u4") for name in ("fingerprints", "first", "copies"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key (0: absent)."""
        slot = self.index.slots(keys)
        here = slot >= 0
        here[here] = self.fingerprints[slot[here]] == _fingerprints(keys[here])
        first, copies = np.zeros((2, len(keys)), np.int64)
        first[here], copies[here] = self.first[slot[here]], self.copies[slot[here]]
        return first, copies

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number - 1] if number else 0:self.ends[number]]


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                key: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, append ``end_id`` and write the store to ``path``.

    Texts are range-partitioned by key before they are encoded, so each is
    encoded once, where it is written.
    """
    prepare(docs.sparkSession)
    definition = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int32())] + [(n, pa.int64()) for n in ("ids_before", "first_key", "last_key", "n_ids")]
                           + [("ids", pa.binary()), ("keys", pa.binary()), ("n_unkeyed", pa.int64()), ("lengths", pa.binary()),
                              ("levels", pa.list_(pa.int64()))]
                           + [(n, pa.binary()) for n in ("level_bits", "fingerprints", "first", "copies")])
        encoder, block = tokens.encoder(definition), TaskContext.get().partitionId()
        keys, ids, held, before = [], [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                for k, found in zip(part.column("key").to_pylist(), encoder.encode(part.column("text"), end_id)):
                    if held >= shard_ids and k != keys[-1]:
                        yield pa.RecordBatch.from_pylist([_shard(block, before, keys, ids)], schema)
                        keys, ids, held, before = [], [], 0, before + held
                    keys.append(k)
                    ids.append(found)
                    held += len(found)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(block, before, keys, ids)], schema)

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store: (doc_id, start, n_tokens, ids_crc32).

    Each key is looked up through the index of its shard. ``start`` counts
    the ids of all documents before it. The ids ahead of each block come
    from one row per writing task, at most as many as shuffle partitions,
    which is why that table may be broadcast.
    """
    prepare(spark)
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (store.groupBy("block").agg(F.sum("n_ids").alias("n"))
              .select("block", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("block_start")))
    needed = ["block_start", "ids_before", "ids", "keys", "n_unkeyed", "lengths", "levels", "level_bits",
              "fingerprints", "first", "copies"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                distinct = np.unique(shard.keys)
                first, copies = shard.find(distinct)
                number = np.concatenate([np.arange(shard.n_unkeyed)] + [np.repeat(first, copies) + (
                    np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies))]).astype(np.int64)
                keys = [None] * shard.n_unkeyed + np.repeat(distinct, copies).tolist()
                found = [shard.document(n) for n in number]
                base = row["block_start"] + row["ids_before"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array([base + int(shard.ends[n]) - len(x) for n, x in zip(number, found)], pa.int64()),
                    pa.array(map(len, found), pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.join(F.broadcast(blocks), "block").select(*needed).mapInArrow(read, DOCUMENT_SCHEMA)


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) for the documents with the given keys. Only shards whose
    key range holds one of them are read; keys not stored give no row."""
    prepare(spark)
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    wanted = F.lit(False)
    for k in keys:
        wanted = wanted | ((F.col("first_key") <= k) & (F.col("last_key") >= k))
    asked = np.unique(np.array(keys, "<i8"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                first, copies = shard.find(asked)
                rows = [(int(k), shard.document(n + i).astype(np.int64)) for k, n, c in zip(asked, first, copies) for i in range(c)]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()),
                                                  pa.array([x for _, x in rows], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return store.where(wanted).mapInArrow(read, "doc_id bigint, ids array<bigint>")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
