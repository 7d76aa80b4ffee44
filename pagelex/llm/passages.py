"""Removing passages of words that an earlier document already has.

Every run of ``window`` words that also stands in a document with a smaller id
is removed from the later one. Runs are found at anchors. A difference cover
is a small set of positions modulo a period such that any two positions reach
members of it by the same step, shorter than the period. So if two documents
share a long enough run, they share a short run that starts at a cover position
in both. Only those short runs are hashed and compared across the corpus: three
of every seven. Around shared anchors, matches are then extended to full
windows, whose hashes are compared in a second exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagelex.llm import exchange
from pagelex.llm.exchange import Chunk, hashed

PERIOD = 7
#: Every difference modulo 7 is one between two of these.
COVER = (0, 1, 3)
#: Stands for a missing doc_id: such a row is later than all others.
NO_ID = 2**63 - 1

DOCUMENT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"

_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(1, 2**64 - 1, 256, np.uint64)
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


class Words:
    """Hashes of a chunk's words, and where documents begin among them."""

    def __init__(self, chunk: Chunk):
        data = chunk.bytes
        # Byte values times powers of one odd number, summed up: the hash of a
        # word is a difference of two sums, brought back to the same power.
        step = 0x9E3779B97F4A7C15
        powers = np.full(len(data) + 1, step, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        back = np.full(len(data) + 1, pow(step, -1, 2**64), np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)))
        inside = np.concatenate(([False], ~_SPACE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, end = edges[::2], edges[1::2]
        self.hashes = hashed((sums[end] - sums[first]) * back[first] + (end - first).astype(np.uint64))
        self.first = np.searchsorted(first, chunk.starts)
        self.counts = np.diff(np.r_[self.first, len(first)])
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.number = np.arange(len(first)) - self.first[self.doc]
        self.ids = np.array([NO_ID if i is None else i for i in chunk.doc_ids], np.int64)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``size`` words in one document, and hashes."""
        n = max(0, len(self.hashes) - size + 1)
        found = np.zeros(n, np.uint64)
        for k in range(size):
            found = found * np.uint64(0xD6E8FEB86659FD93) + self.hashes[k:k + n]
        starts = np.flatnonzero(self.number[:n] + size <= self.counts[self.doc[:n]])
        return starts, hashed(found[starts])


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the short runs at cover positions."""
    starts, keys = words.runs(window - PERIOD + 1)
    chosen = np.isin(words.number[starts] % PERIOD, COVER)
    return starts[chosen], keys[chosen]


def _ask_anchors(chunk: Chunk, window: int) -> exchange.Keys:
    words = Words(chunk)
    starts, keys = _anchors(words, window)
    order, first, _ = exchange.groups(keys)
    last = np.r_[first[1:], len(keys)] - 1
    # Starts are in order within a group, so first and last tell documents apart.
    several = words.doc[starts[order[first]]] != words.doc[starts[order[last]]]
    return keys[order[first]], several.astype(np.uint64)


def _candidates(chunk: Chunk, words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold a shared anchor: their starts and hashes."""
    starts, keys = _anchors(words, window)
    order, _, group = exchange.groups(keys)
    near = np.zeros(len(words.hashes) + 1, np.int64)
    if len(keys):
        hit = starts[order[chunk.answers[0][group].astype(bool)]]
        np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
        np.add.at(near, hit + 1, -1)
    starts, keys = words.runs(window)
    chosen = np.cumsum(near)[starts] > 0
    return starts[chosen], keys[chosen]


def _ask_windows(chunk: Chunk, window: int) -> exchange.Keys:
    """Each candidate window with the smallest document that has it here."""
    words = Words(chunk)
    starts, keys = _candidates(chunk, words, window)
    order, first, _ = exchange.groups(keys)
    owners = words.ids[words.doc[starts[order]]]
    least = np.minimum.reduceat(owners, first) if len(first) else owners
    return keys[order[first]], least.view(np.uint64)


def _smaller(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """1 where another chunk has the key in a smaller document."""
    order, first, group = exchange.groups(keys)
    owners = values.view(np.int64)
    out = np.empty(len(keys), "u1")
    out[order] = np.minimum.reduceat(owners[order], first)[group] < owners[order]
    return out


def _removed(chunk: Chunk, words: Words, window: int) -> np.ndarray:
    """Which of the chunk's words stand in a window of a smaller document."""
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    starts, keys = _candidates(chunk, words, window)
    if len(keys):
        order, first, group = exchange.groups(keys)
        owners = words.ids[words.doc[starts[order]]]
        gone = chunk.answers[1][group].astype(bool) | (np.minimum.reduceat(owners, first)[group] < owners)
        at = starts[order[gone]]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + window, -1)
    return np.cumsum(cover)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs``.

    Words are runs without ASCII white space; ``kept_sha256`` digests the kept
    ones, joined by single spaces. Null and empty texts have no words. Rows
    with the same doc_id keep what they share; a row without an id is later
    than all others. ``window`` must be longer than the cover's period.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    chunks = exchange.write_chunks(docs)
    chunks = exchange.ask(chunks, lambda c: _ask_anchors(c, window), exchange.shared)
    chunks = exchange.ask(chunks, lambda c: _ask_windows(c, window), _smaller)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in exchange.opened(batches):
            words = Words(chunk)
            removed = _removed(chunk, words, window)
            rows = []
            for i, first in enumerate(words.first):
                gone = removed[first:first + words.counts[i]]
                kept = chunk.text(i).split()
                if gone.any():
                    kept = [kept[k] for k in np.flatnonzero(~gone)]
                rows.append((chunk.doc_ids[i], len(gone), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.string(),))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return chunks.mapInArrow(clean, DOCUMENT_SCHEMA)
