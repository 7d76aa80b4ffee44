"""Exact top-k search among vectors by inner product.

Vectors are kept as a vector-approximation file: next to each slice of exact
vectors stands a table of one-byte cells. A product of the queries with the
cells bounds all scores of the slice at once. Exact vectors are then read in
the order of their upper bounds until the k-th best result can't be beaten.

Every block of queries visits every slice; the vectors are shuffled once, the
queries once per slice. What leaves a slice is ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelex.llm.workers import prepare
from pagelex.session import work_dir

#: Cells per component of a vector; their number fits in a byte.
CELLS = 64
#: Vectors of a slice and queries of a block.
SLICE, BLOCK = 8192, 1024
#: Exact vectors read at a time.
READ = 16

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Approximated:
    """A slice of whole-number vectors with their cells.

    Of equal vectors only the ``k`` + 1 smallest ids are kept: no query can
    have more of them among its results, itself left out.
    """

    ids: np.ndarray
    exact: np.ndarray
    cells: np.ndarray
    middle: np.ndarray
    width: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, k: int) -> "Approximated":
        order = np.lexsort([ids, *vectors.T])
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(1)]
        repeated = ~new & np.r_[False, ids[1:] == ids[:-1]]
        ids, vectors, new = ids[~repeated], vectors[~repeated], new[~repeated]
        first = np.flatnonzero(new)
        kept = np.arange(len(ids)) - first[np.cumsum(new) - 1] <= k
        ids, vectors = ids[kept], vectors[kept]
        low = vectors.min(0)
        width = (vectors.max(0) - low) // CELLS + 1
        return cls(ids, vectors, ((vectors - low) // width).astype("u1"), low + (width - 1) / 2, width)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Middle score of each query and vector, and how far each query's
        true scores may lie from it."""
        q = queries.astype("f8")
        middle = (q * self.width) @ self.cells.T.astype("f8") + (q @ self.middle)[:, None]
        rounding = 1e-12 * (np.abs(q) @ (np.abs(self.middle) + self.width * CELLS))
        return middle, np.abs(q) @ ((self.width - 1) / 2) + rounding

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of each query's ``k`` best vectors, best first."""
        middle, slack = self.bounds(queries)
        for query_id, query, scores, far in zip(query_ids, queries, middle, slack):
            others = np.flatnonzero(self.ids != query_id)
            scores = scores[others]
            if len(others) > k:
                # The k-th highest lower bound rules most vectors out unread.
                close = scores >= np.partition(scores, -k)[-k] - 2 * far
                others, scores = others[close], scores[close]
            order = np.argsort(-scores, kind="stable")
            places, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for start in range(0, len(order), READ):
                if len(found) == k and scores[order[start]] + far < found[-1]:
                    break
                read = others[order[start:start + READ]]
                places = np.r_[places, read]
                found = np.r_[found, self.exact[read] @ query]
                top = np.lexsort([self.ids[places], -found])[:k]
                places, found = places[top], found[top]
            yield places, found


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """(id, size, ids, data): vectors of one length packed into rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")], np.int64)
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for start in range(0, same.num_rows, rows):
                    part = same.slice(start, rows)
                    data = part.column("vector").flatten().to_numpy().astype("<i8")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size]), pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()], pa.binary()),
                         pa.array([data.tobytes()], pa.binary())], ["size", "ids", "data"])

    packed = vectors.mapInArrow(pack, "size bigint, ids binary, data binary")
    path = work_dir(vectors.sparkSession, "packed-vectors")
    packed.select(F.monotonically_increasing_id().alias("number"), "*").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest
    inner products for each query, ties by smaller vec_id.

    Both tables have vec_id and embedding. Components are multiplied by ``scale``
    and rounded down, so scores are exact whole numbers; they must fit in 64
    bits. A query does not find rows with its own id. Rows without an id, and
    vectors that are null, empty or hold a null or non-finite component, take no
    part; neither does a vector for queries of another length. Repeated rows
    count once, and several vectors under one id count as one each.
    """
    prepare(vectors.sparkSession)

    def sound(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("vector")))

    slices = _packed(sound(vectors), SLICE)
    blocks = _packed(sound(queries), BLOCK)
    visits = slices.select("number", "size").join(blocks.drop("number"), "size")
    kinds = (slices.select("number", "size", F.lit(0).alias("kind"), "ids", "data")
             .unionByName(visits.select("number", "size", F.lit(1).alias("kind"), "ids", "data")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for row in range(batch.num_rows):
                size, kind, ids, data = (batch.column(c)[row].as_py() for c in ("size", "kind", "ids", "data"))
                ids, data = np.frombuffer(ids, "<i8"), np.frombuffer(data, "<i8").reshape(-1, size)
                if kind == 0:
                    current = Approximated.of(ids, data, k)
                    continue
                found = list(current.best(ids, data, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(p) for p, _ in found])), pa.array(current.ids[np.concatenate([p for p, _ in found])]),
                     pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

    found = kinds.repartition("number").sortWithinPartitions("number", "kind").mapInArrow(search, RESULT_SCHEMA).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
