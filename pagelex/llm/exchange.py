"""Asking the whole corpus about hash keys, a few bytes per key.

Copied passages show up as hash keys that occur in several places. A corpus
has about as many keys as words or bytes, too many for one row each. So texts
are first written as *chunks* of some megabytes, and the keys of a chunk travel
as packed arrays:

1. ``question`` computes the sorted keys of a chunk, with a value for each.
2. The range of keys is divided into buckets. Each bucket gets the keys of all
   chunks that fall into it; ``answer`` sees them side by side and gives every
   key one byte.
3. The answers return to their chunk, in the order of its keys.

A key is sent once per chunk however often it occurs there, so a passage that
half the corpus shares costs its bucket one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.llm.workers import prepare, slices
from pagelex.session import work_dir

CHUNK_BYTES = 4 << 20
CHUNK_SCHEMA = "chunk bigint, doc_ids array<bigint>, lengths binary, texts binary"

Keys = tuple[np.ndarray, np.ndarray]


@dataclass
class Chunk:
    """Texts of one chunk as one run of bytes, a line feed after each."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    data: bytes
    answers: list[np.ndarray] = field(default_factory=list)
    others: pa.StructArray | None = None

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, "u1")

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths + 1) - self.lengths - 1

    def text(self, i: int) -> bytes:
        start = int(self.starts[i])
        return self.data[start:start + int(self.lengths[i])]


def hashed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number with its bits well mixed (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def write_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write (doc_id, text) rows as chunks and read them back. A null text
    counts as empty; a text longer than a chunk is one by itself. A struct
    column ``others`` travels along unchanged."""
    prepare(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", chunk_bytes):
                texts = [(t.as_py() or "").encode() for t in part.column("text")]
                data = b"".join(t + b"\n" for t in texts)
                carried = [pa.ListArray.from_arrays([0, part.num_rows], pa.concat_arrays([part.column("others")]))] if carries else []
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int64()), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.array(list(map(len, texts)), "<i8").tobytes()], pa.binary()),
                    pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary()), *carried], ["chunk", "doc_ids", "lengths", "texts"] + ["others"] * carries)
                number += 1

    carries = "others" in docs.columns
    schema = CHUNK_SCHEMA + (f", others array<{docs.schema['others'].dataType.simpleString()}>" if carries else "")
    path = work_dir(docs.sparkSession, "chunks")
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"), *["others"] * carries)
     .mapInArrow(write, schema).write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Chunk]]:
    """The chunks of a task one by one, with the answers they have so far."""
    for batch in batches:
        for i in range(batch.num_rows):
            plain = [c for c in batch.schema.names if c != "others"]
            row = batch.select(plain).slice(i, 1).to_pylist()[0]
            others = batch.column("others")[i].values if "others" in batch.schema.names else None
            lengths = np.frombuffer(row["lengths"], "<i8")
            data = pa.decompress(row["texts"], int(lengths.sum()) + len(lengths), "zstd", asbytes=True)
            answers = [np.frombuffer(b"".join(row[k] or []), "u1") for k in sorted(k for k in row if k.startswith("answer_"))]
            yield row["chunk"], Chunk(row["doc_ids"], lengths, data, answers, others)


def _packed(numbers: np.ndarray) -> bytes:
    """The bytes of 64-bit numbers, all first bytes first: sorted keys differ
    little in their high bytes, which shuffle compression then removes."""
    return numbers.view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(8, -1).T.copy().view("<u8").reshape(-1)


def ask(chunks: DataFrame, question: Callable[[Chunk], Keys], answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``chunks`` with one more column of answers.

    ``question`` gives a chunk's keys, ascending, and a 64-bit value for each.
    ``answer`` gets the keys and values that several chunks sent to a bucket,
    and returns a byte for each of them.
    """
    spark = chunks.sparkSession
    buckets = max(1, chunks.select("chunk").count() // 2)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in opened(batches):
            keys, values = question(chunk)
            if not len(keys):
                continue
            # The bucket of a key, in ascending order as the keys are.
            of = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            ends = np.r_[first[1:], len(keys)]
            yield pa.RecordBatch.from_arrays([
                pa.array(of[first].astype(np.int64)), pa.array(np.full(len(first), number)),
                pa.array([_packed(keys[a:b]) for a, b in zip(first, ends)], pa.binary()),
                pa.array([_packed(values[a:b]) for a, b in zip(first, ends)], pa.binary())], ["bucket", "chunk", "keys", "values"])

    def settled(bucket: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        codes = answer(np.concatenate([_unpacked(k) for _, k, _ in rows]), np.concatenate([_unpacked(v) for _, _, v in rows]))
        ends = np.cumsum([len(k) // 8 for _, k, _ in rows])
        return pa.RecordBatch.from_arrays([
            pa.array([c for c, _, _ in rows], pa.int64()), pa.array([bucket] * len(rows), pa.int64()),
            pa.array([codes[a:b].astype("u1").tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.binary())],
            ["chunk", "bucket", "codes"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:
            for b, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "chunk", "keys", "values"))):
                if b != bucket and rows:
                    yield settled(bucket, rows)
                    rows = []
                bucket = b
                rows.append(row)
        if rows:
            yield settled(bucket, rows)

    path = work_dir(spark, "answers")
    answers = (chunks.drop("others").mapInArrow(send, "bucket bigint, chunk bigint, keys binary, values binary")
               .repartition("bucket").sortWithinPartitions("bucket", "chunk")
               .mapInArrow(settle, "chunk bigint, bucket bigint, codes binary"))
    name = f"answer_{sum(c.startswith('answer_') for c in chunks.columns)}"
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("bucket", "codes"))), lambda x: x["codes"])
    answers.groupBy("chunk").agg(ordered.alias(name)).write.parquet(path)
    return chunks.join(spark.read.schema(f"chunk bigint, {name} array<binary>").parquet(path), "chunk", "left")


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal entries brought together: their order, the first place of each
    group in it, and the group of each place."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for k in keys:
        changed[1:] |= k[order[1:]] != k[order[:-1]]
    return order, np.flatnonzero(changed), np.cumsum(changed) - 1


def shared(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """An answer: 1 for keys that another chunk has too, and for those whose
    value says that they occur several times in their own."""
    order, first, group = groups(keys)
    found = (np.diff(np.r_[first, len(keys)]) > 1) | (np.maximum.reduceat(values[order], first) > 0)
    out = np.empty(len(keys), "u1")
    out[order] = found[group]
    return out
