"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set when it is set
in more than half the hashes of the document's word shingles. Documents are
linked when few bits differ, and a group is whatever links connect.

Pairs are found by pigeonring filtering. Cut the fingerprint into a ring of
one more segments than bits may differ. If two fingerprints are close enough,
there is a segment from which on the differences stay in proportion: none in
it, at most one in it and the next together, at most two in three, and so on
round the ring. The first two segments of that chain make the join key. One
side holds them as they are, the other also with each single bit of the
second segment turned. The rest of the chain is tested inside the join; its
last link is the full distance.

Equal fingerprints are merged before the join, so a group of copies of any
size is one row there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelex.llm.workers import prepare
from pagelex.operators.components import smallest_reachable
from pagelex.session import work_dir

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text as an unsigned integer.

    Words are runs without ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle has one shingle of all its words; one
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    number = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, number, 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                           for i in range(start, min(number, start + 100_000))], "<u8")
        votes += np.unpackbits(hashes.view("u1"), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > number, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed bigint."""
    prepare(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view("i8"))], ["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
            .mapInArrow(read, "doc_id bigint, bits bigint"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(segment: tuple[int, int]) -> int:
    value = ((1 << segment[1]) - 1) << segment[0]
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _signed(bit: int) -> int:
    return (1 << bit) - (1 << BITS) if bit == BITS - 1 else 1 << bit


def close_pairs(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) for distinct fingerprints (column ``bits``) that differ in 1 to
    ``max_bits`` bits. A pair may be listed more than once."""
    ring = _segments(max_bits)
    size = len(ring)

    def keys(column: str, turned: bool) -> Column:
        out = []
        for i, segment in enumerate(ring):
            following = ring[(i + 1) % size]
            own = F.col(column).bitwiseAND(F.lit(_mask(segment) | _mask(following)).cast("bigint"))
            bits = range(following[0], sum(following)) if turned else ()
            out += [F.struct(F.lit(i).alias("at"), value.alias("key"))
                    for value in (own, *(own.bitwiseXOR(F.lit(_signed(b)).cast("bigint")) for b in bits))]
        return F.inline(F.array(*out))

    left = distinct.select(F.col("bits").alias("a"), keys("bits", False))
    right = distinct.select(F.col("bits").alias("b"), keys("bits", True))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(size):
        within, mask = F.lit(True), 0
        for step in range(size):
            mask |= _mask(ring[(i + step) % size])
            within = within & (F.bit_count(differing.bitwiseAND(F.lit(mask).cast("bigint"))) <= step)
        chain = chain | ((F.col("at") == i) & within)
    # The keys pack well but unfold to many times their size. Merging keeps them
    # in the tasks, where a broadcast would gather them on the driver.
    return left.hint("merge").join(right, ["at", "key"]).where((F.col("a") != F.col("b")) & chain).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the
    smallest doc_id that links reach, the document's own included. Null and
    empty texts have fingerprint zero and link like any other. Repeated rows
    stay; a row without a doc_id belongs to the component of its fingerprint,
    which is null if no member has an id.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    marked = spark.read.schema("doc_id bigint, bits bigint").parquet(path)
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    linked = smallest_reachable(close_pairs(firsts.select("bits"), max_bits))
    # Components are found among fingerprints; name each by its smallest document.
    grouped = firsts.join(linked.withColumnRenamed("vertex", "bits"), "bits", "left")
    names = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("name"))
    named = (grouped.join(names, "component", "left")
             .select("bits", F.coalesce("name", "first").alias("component_id")))
    return (marked.join(named, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
