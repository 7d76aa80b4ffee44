"""Removing long byte strings that occur anywhere else in a corpus.

The equal substrings of a text are neighbours in its suffix array. Prefix
doubling builds that array from ranks: the rank of the string of length 2k at
a position is that of the pair of ranks of length k at the position and k
further on. Positions leave as soon as their rank is unique, and ranking ends
at the length of interest, so only repeated strings are carried to the end.

Ranks are 64-bit hashes here, which any task can compute alone. The doublings
whose outcome every position would have to share with the corpus are made
inside the tasks; the corpus sorts ranks twice:

1. At the first length, only for *anchors*. The anchor of a long string is the
   smallest rank of a short string in it, so equal long strings have equal
   anchors at the same offset. Each anchor is sorted with the rank of all that
   the long strings around it cover. Where both are shared, all those strings
   are repeated; where the anchor is unique, none is.
2. At the full length, for the strings that remain: those around the places
   where copies begin, end or differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagelex.llm import exchange
from pagelex.llm.exchange import Chunk, hashed

#: Length of the short strings whose ranks choose anchors.
ANCHOR = 32
#: Starts that are looked at together: a power of two, and the longest string of interest.
PART = 1 << 15
#: What the corpus says about an anchor and its surroundings.
UNIQUE, REPEATED, OPEN, WITNESS = range(4)

DOCUMENT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

_BYTE_RANKS = np.random.default_rng(8128).integers(1, 2**64 - 1, 256, np.uint64)


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(32)
    return x


def _short_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of the strings of length ``ANCHOR`` at every position."""
    ranks, size = _BYTE_RANKS[data], 1
    while size < ANCHOR:
        ranks = _pairs(ranks[:max(0, len(ranks) - size)], ranks[size:])
        size *= 2
    return ranks


def _ranks(short: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` at some positions. A length between
    two doublings is made of the smaller one twice, overlapping."""
    if length == ANCHOR:
        return short[at]
    half = ANCHOR << ((length - 1) // ANCHOR).bit_length() - 1
    return _pairs(_ranks(short, at, half), _ranks(short, at + length - half, half))


@dataclass
class Anchors:
    """Runs of long strings with one anchor: first and last start, the rank of
    the anchor, and that of everything the strings cover."""

    first: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    around: np.ndarray
    short: np.ndarray
    length: int

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Hash keys of the long strings at some starts."""
        return hashed(_ranks(self.short, at, self.length))

    def starts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All starts in the chosen runs, and the run of each."""
        runs = np.flatnonzero(chosen)
        sizes = self.last[runs] - self.first[runs] + 1
        of = np.repeat(runs, sizes)
        return self.first[of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes), of


def _places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Short ranks, and for each start the place of the smallest one in the
    long string there. Parts of the data are small enough for a CPU's cache."""
    short, place = np.zeros(len(data), np.uint64), np.zeros(len(data), np.int32)
    low = np.uint64(2 * PART - 1)
    for start in range(0, max(0, len(data) - length + 1), PART):
        own = _short_ranks(data[start:start + PART + length - 1])
        short[start:start + len(own)] = own
        # The place fills the low bits, so the first of equal ranks wins.
        least = own & ~low
        least |= np.arange(len(own), dtype=np.uint64)
        size, span = 1, length - ANCHOR + 1
        while size < span:
            step = min(size, span - size)
            least = np.minimum(least[:len(least) - step], least[step:])
            size += step
        place[start:start + len(least)] = (least & low).astype(np.int32) + start
    return short, place


def _anchors(chunk: Chunk, length: int) -> Anchors:
    short, place = _places(chunk.bytes, length)
    inside = np.zeros(len(chunk.data) + 1, np.int32)
    whole = chunk.lengths >= length
    inside[chunk.starts[whole]] += 1
    inside[(chunk.starts + chunk.lengths - length + 1)[whole]] -= 1
    starts = np.flatnonzero(np.cumsum(inside, out=inside))
    del inside
    place = place[starts]
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(place) != 0)) + 1
    begin = np.r_[0, cut] if len(starts) else cut
    end = np.r_[cut, len(starts)] - 1 if len(starts) else cut
    first, last, place = starts[begin], starts[end], place[begin]
    shape = ((last - first) * length + place - first).astype(np.uint64)
    covered = _pairs(_ranks(short, first, length), _ranks(short, last, length))
    # Smallest ranks are small numbers; hashed, they spread over all buckets.
    return Anchors(first, last, hashed(short[place]), hashed(_pairs(covered, shape)), short, length)


def _ask_anchors(chunk: Chunk, length: int) -> exchange.Keys:
    """Each anchor with its surroundings, twice if it occurs again here."""
    anchors = _anchors(chunk, length)
    order, first, group = exchange.groups(anchors.rank, anchors.around)
    sent = order[np.arange(len(order)) - first[group] < 2]
    return anchors.rank[sent], anchors.around[sent]


def _judge(ranks: np.ndarray, around: np.ndarray) -> np.ndarray:
    order, first, group = exchange.groups(ranks, around)
    several = np.diff(np.r_[first, len(order)]) > 1
    _, anchor, of = exchange.groups(ranks[order[first]])
    varied = (np.diff(np.r_[anchor, len(first)]) > 1)[of]
    code = np.select([several & varied, several, varied], [REPEATED, REPEATED, OPEN], UNIQUE)[group]
    # One of the repeated surroundings stands in for all when others look for
    # parts of them.
    code[first[several & varied]] = WITNESS
    out = np.empty(len(order), "u1")
    out[order] = code
    return out


def _codes(chunk: Chunk, anchors: Anchors) -> np.ndarray:
    order, first, group = exchange.groups(anchors.rank, anchors.around)
    sent = np.flatnonzero(np.arange(len(order)) - first[group] < 2)
    answer = np.zeros(len(order), "u1")
    answer[sent] = chunk.answers[0]
    out = np.empty(len(order), "u1")
    out[order] = answer[first[group]]
    return out


def _ask_strings(chunk: Chunk, length: int) -> exchange.Keys:
    anchors = _anchors(chunk, length)
    starts, _ = anchors.starts(_codes(chunk, anchors) >= OPEN)
    keys = anchors.strings(starts)
    order, first, _ = exchange.groups(keys)
    return keys[order[first]], (np.diff(np.r_[first, len(keys)]) > 1).astype(np.uint64)


def _removed(chunk: Chunk, length: int) -> np.ndarray:
    """Which of the chunk's bytes a repeated string covers."""
    anchors = _anchors(chunk, length)
    codes = _codes(chunk, anchors)
    cover = np.zeros(len(chunk.data) + 1, np.int64)
    whole = (codes == REPEATED) | (codes == WITNESS)
    np.add.at(cover, anchors.first[whole], 1)
    np.add.at(cover, anchors.last[whole] + length, -1)
    starts, of = anchors.starts(codes >= OPEN)
    order, _, group = exchange.groups(anchors.strings(starts))
    if len(starts):
        found = starts[order[chunk.answers[1][group].astype(bool)]]
        np.add.at(cover, found, 1)
        np.add.at(cover, found + length, -1)
    return np.cumsum(cover)[:-1] > 0


def _answered(docs: DataFrame, length: int) -> DataFrame:
    if not ANCHOR < length <= PART:
        raise ValueError(f"repeated strings must have {ANCHOR + 1} to {PART} bytes")
    chunks = exchange.write_chunks(docs)
    chunks = exchange.ask(chunks, lambda c: _ask_anchors(c, length), _judge)
    return exchange.ask(chunks, lambda c: _ask_strings(c, length), exchange.shared)


def remove_repeated_strings(docs: DataFrame, length: int = 400, with_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row.

    Texts are UTF-8 bytes; each byte that a string of ``length`` bytes covers
    is removed if that string also starts anywhere else, in the same text or
    another. ``n_spans`` counts the removed runs and ``kept_sha256`` digests
    what remains. Null and empty texts have no bytes; repeated rows repeat each
    other. With ``with_text`` a last column ``text`` has the remaining text,
    without the bytes of characters that were cut in two. A struct column
    ``others`` of ``docs`` comes back as it was.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in exchange.opened(batches):
            removed, rows = _removed(chunk, length), []
            for i, start in enumerate(chunk.starts):
                gone = removed[start:start + chunk.lengths[i]]
                text = chunk.text(i)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, "u1")[~gone].tobytes() if spans else text
                row = (chunk.doc_ids[i], len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
                rows.append(row + (kept.decode(errors="ignore"),) * with_text)
            kinds = (pa.int64(),) * 4 + (pa.string(),) * (1 + with_text)
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] + [chunk.others] * carries
            yield pa.RecordBatch.from_arrays(columns, names[:len(kinds)] + ["others"] * carries)

    carries = "others" in docs.columns
    schema = DOCUMENT_SCHEMA + ", text string" * with_text + (f", others {docs.schema['others'].dataType.simpleString()}" if carries else "")
    return _answered(docs, length).mapInArrow(clean, schema)
