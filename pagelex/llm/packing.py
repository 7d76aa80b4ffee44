"""Packing documents into as few training sequences as possible.

Every document becomes one piece, or several when it is longer than a
sequence. Only the *lengths* of pieces decide which go together, and there
are at most ``capacity`` of them. So the plan is made from a count of pieces
per length, in time that doesn't depend on the number of documents:

1. Large pieces, longer than a third of a sequence, fit at most twice. From
   the longest on, each is matched with the longest other one that fits.
2. Smaller pieces, again from the longest on, go into the smallest gap that
   holds them, and into new sequences where there is none.

The plan says where the first, second, ... piece of each length goes. Pieces
are numbered per length within the task that cut them; adding the counts of
the tasks before it numbers them across the corpus without moving them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelex.llm import tokens
from pagelex.llm.workers import prepare, slices
from pagelex.session import work_dir

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where pieces go, for a count of pieces per length.

    Returns rows (length, from, sequence, offset, each) and the number of
    sequences. Pieces ``from``, ``from + 1``, ... of that length, up to the
    next row's, fill the sequences from ``sequence`` on, ``each`` in every
    one, starting at ``offset``.
    """
    rows, made = [], 0
    gaps: list[int] = []  # sorted sizes of free space
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free space: (first sequence, number)
    given: dict[int, int] = defaultdict(int)

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((first, number))

    def place(length: int, number: int, first: int, offset: int, each: int = 1) -> None:
        rows.append((length, given[length], first, offset, each))
        given[length] += number

    left = dict(counts)
    large = sorted(n for n in left if 3 * n > capacity)
    for length in large[::-1]:  # a copy, as lengths that are used up leave the list
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and not left[large[at]]:
                large.pop(at)
                at -= 1
            mate = large[at] if at >= 0 else None
            if mate is None or mate == length and left[length] == 1:
                smaller = next((n for n in reversed(large[:max(at, 0)]) if left[n]), None)
                mate = smaller
            if mate is None:
                place(length, left[length], made, 0)
                leave(capacity - length, made, left[length])
                made, left[length] = made + left[length], 0
                break
            number = left[length] // 2 if mate == length else min(left[length], left[mate])
            left[length] -= number
            left[mate] -= number
            place(length, number, made, 0)
            place(mate, number, made, length)
            leave(capacity - length - mate, made, number)
            made += number
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                number = -(-left[length] // each)
                leave(capacity, made, number)
                made += number
                continue
            gap = gaps[at]
            first, number = groups[gap].pop()
            if not groups[gap]:
                gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            place(length, filled * each, first, capacity - gap, each)
            left[length] -= filled * each
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, number - filled)
    assert all(given[length] == number for length, number in counts.items()), "the plan leaves out pieces"
    return np.array(sorted(rows), np.int64).reshape(-1, 5), made


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id`` and cut what exceeds ``capacity``.

    A null text counts as empty. Repeated rows stay separate documents.
    ``nth`` numbers the pieces of one length within one ``task``.
    """
    prepare(docs.sparkSession)
    definition = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = tokens.encoder(definition), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for key, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"), end_id)):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((key, piece, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)]))
                        seen[len(own)] += 1
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every
    piece of every document; an empty table gives an empty one.

    The pieces are written once, so their numbering stays as it is when a
    task runs again.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    cut_documents(docs, tokenizer_path, capacity, end_id).write.parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows reach this process: one for each length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows, _ = plan(counts, capacity)
    lengths, froms, firsts, offsets, each = rows.T
    starts = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(), number.to_numpy()
        at = np.empty(len(n), np.int64)
        for one in np.unique(size):
            here = size == one
            a, b = starts[one], starts[one + 1]
            at[here] = a + np.searchsorted(froms[a:b], n[here], "right") - 1
        beyond = n - froms[at]
        return pd.DataFrame({"sequence_id": firsts[at] + beyond // each[at],
                             "offset": offsets[at] + beyond % each[at] * size})

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = per_task.select("task", "length", before.alias("before"))
    return (pieces.join(ahead, ["task", "length"]).withColumn("at", placed("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
