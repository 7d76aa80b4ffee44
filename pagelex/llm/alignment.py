"""Aligning the tokens of two tokenizers on the same texts.

Tokens are byte ranges of a text. Tokens of the two sides are *linked* if their
ranges overlap, and a *group* is what links connect. Sorted by start, with the
largest end so far kept for each, a new group begins wherever a token starts at
or past that end. Within a group, each token of one side is linked to a run of
tokens of the other.

How many documents of the corpus hold a linked pair of ids tells good partners
from chance ones. Texts are aligned once, in chunks. A chunk sends each pair of
ids once, with the number of its documents that hold it, and gets the counts of
the whole corpus back in the same order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagelex.llm.workers import prepare, slices
from pagelex.session import work_dir

#: Bytes of text that share one row of pairs, and that are aligned together.
CHUNK_BYTES, PART_BYTES = 8 << 20, 1 << 20
#: Byte-level tokenizers always begin a token at a space before a letter or digit.
WORD_START = re.compile(r" (?=\w)")
#: Distinct words whose ids a worker keeps; beyond that it starts anew.
CACHED_WORDS = 300_000
CHUNK_SCHEMA = ("chunk bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
                "n_links array<bigint>, groups array<string>, links binary, pairs array<bigint>, holders array<bigint>")
RESULT_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                 "count_sum bigint, groups_sha256 string")

_tokenizers: dict[tuple[int, int], "Pair"] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for the letters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair:
    """A byte-level tokenizer (side A) and a sentence piece model (side B)."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda x: x[1])
        self.bytes_a = [b""] * (vocabulary[-1][1] + 1)
        for token, i in vocabulary:
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b)]
        # Each id as text with the mark that can follow it: none, ',', ';' or '|'.
        self.cache: dict[str, bytes] = {}
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{mark}" for mark in ("", ",", ";", "|") for i in range(self.ids)]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of some words, each with a space before it, into the cache.
        They are encoded as one text and told apart by their bytes."""
        joined = "".join(f" {w}" for w in words).encode()
        ids = np.array(self.a.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, "<u4")
        if b"".join(map(self.bytes_a.__getitem__, ids.tolist())) != joined:
            raise ValueError("the byte-level tokenizer must not change texts")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = (np.searchsorted(np.cumsum(self.sizes[0][ids]), ends) + 1) * 4
        raw = ids.tobytes()
        self.cache.update(zip(words, map(raw.__getitem__, map(slice, [0, *last[:-1].tolist()], last.tolist()))))

    def _encode_a(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of a space and each text; each distinct word is encoded once."""
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        cut = list(map(WORD_START.split, texts))
        new = {w for words in cut for w in words if w not in self.cache}
        plain = [w for w in new if WORD_START.match(f" {w}")]
        for start in range(0, len(plain), 2_000):
            self._learn(plain[start:start + 2_000])
        for other in new.difference(plain):
            self._learn([other])
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "<u4") for words in cut]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where the B tokens don't spell the text."""
        full = [i for i, t in enumerate(texts) if t]
        found_a = self._encode_a([texts[i] for i in full])
        found_b = self.b.encode([texts[i] for i in full], num_threads=1)
        a, b = ([np.zeros(0, np.int64)] * len(texts) for _ in range(2))
        for i, x, y in zip(full, found_a, found_b):
            if b"".join(map(self.bytes_b.__getitem__, y)) == b" " + texts[i].encode():
                a[i], b[i] = x.astype(np.int64), np.array(y, np.int64)
        return a, b


@dataclass
class Aligned:
    """The tokens of some texts, sorted by start with side A first, and their links."""

    ids: np.ndarray
    side: np.ndarray
    doc: np.ndarray
    group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(a: list[np.ndarray], b: list[np.ndarray], sizes: list[np.ndarray]) -> Aligned:
    """Groups and links of texts whose ids on both sides are ``a`` and ``b``.
    ``sizes`` has the number of bytes of each id of either side. Both sides must
    spell the same bytes, so texts can lie one behind the other."""
    ids = [np.concatenate(x) for x in (a, b)]
    ends = [np.cumsum(size[i]) for size, i in zip(sizes, ids)]
    starts = [end - size[i] for end, size, i in zip(ends, sizes, ids)]
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort([side, start])
    reach = np.maximum.accumulate(end[order])
    opens = np.r_[True, start[order][1:] >= reach[:-1]][:len(order)]
    # The B tokens that overlap an A token follow one another.
    first = np.searchsorted(ends[1], starts[0], "right")
    number = np.searchsorted(starts[1], ends[0], "left") - first
    link_a = np.repeat(np.arange(len(number)), number)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(number) - number - first, number)
    doc = np.concatenate([np.repeat(np.arange(len(x)), list(map(len, x))) for x in (a, b)]).astype(np.int64)
    return Aligned(np.concatenate(ids)[order], side[order], doc[order], np.cumsum(opens), link_a, link_b)


def _groups_written(found: Aligned, texts: int, pair: Pair) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2``."""
    order = np.lexsort([found.side, found.group])
    ids, side, doc, group = found.ids[order], found.side[order], found.doc[order], found.group[order]
    mark = np.ones(len(ids), np.int64)
    mark[:-1][side[1:] != side[:-1]] = 3
    mark[:-1][group[1:] != group[:-1]] = 2
    bounds = np.searchsorted(doc, np.arange(texts + 1))
    mark[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = 0
    written = list(map(pair.written.__getitem__, (mark * pair.ids + ids).tolist()))
    return ["".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]


def _part(texts: list[str], pair: Pair) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns for each text, the pair of ids of every link, and its text."""
    a, b = pair.encode(texts)
    n_a, n_b = list(map(len, a)), list(map(len, b))
    found = align(a, b, pair.sizes)
    flat = [np.concatenate(side) for side in (a, b)]
    keys = flat[0][found.link_a] << 32 | flat[1][found.link_b]
    doc = np.repeat(np.arange(len(texts)), n_a)[found.link_a]
    opens = np.diff(found.group, prepend=0) > 0
    written = _groups_written(found, len(texts), pair)
    columns = {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(found.doc[opens], minlength=len(texts)).tolist(),
        "n_links": np.bincount(doc, minlength=len(texts)).tolist(),
        "groups": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]}
    return columns, keys, doc


def _tokenizers_of(definition: Broadcast, model: Broadcast) -> Pair:
    key = (hash(definition.value), hash(model.value))
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Pair(definition.value, model.value)
    return _tokenizers[key]


def _chunks(docs: DataFrame, definition: Broadcast, model: Broadcast) -> DataFrame:
    """Align all texts and write them as chunks (see ``CHUNK_SCHEMA``)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pair, number = _tokenizers_of(definition, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, "text", CHUNK_BYTES):
                columns, keys, held, holders = {}, [], [], []
                for part in slices(rows, "text", PART_BYTES):
                    own, found, doc = _part([t or "" for t in part.column("text").to_pylist()], pair)
                    for name, values in own.items():
                        columns.setdefault(name, []).extend(values)
                    # Distinct pairs of each text, then how many texts have each.
                    order = np.lexsort([doc, found])
                    new = np.r_[True, (np.diff(found[order]) != 0) | (np.diff(doc[order]) != 0)][:len(order)]
                    unique, count = np.unique(found[order][new], return_counts=True)
                    keys.append(found)
                    held.append(unique)
                    holders.append(count)
                pairs, at = np.unique(np.concatenate(held), return_inverse=True)
                count = np.bincount(at, np.concatenate(holders), len(pairs)).astype(np.int64)
                links = np.searchsorted(pairs, np.concatenate(keys)).astype("<u4")
                out = {"chunk": [number], "doc_ids": [rows.column("doc_id").to_pylist()], **{k: [v] for k, v in columns.items()},
                       "links": [pa.compress(links.tobytes(), "zstd", asbytes=True)], "pairs": [pairs], "holders": [count]}
                kinds = [pa.int64()] + [pa.list_(pa.int64())] * 5 + [pa.list_(pa.string()), pa.binary()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], list(out))
                number += 1

    path = work_dir(docs.sparkSession, "aligned")
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
     .mapInArrow(work, CHUNK_SCHEMA).write.parquet(path))
    return docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(path)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            get = {c: batch.column(c)[row] for c in batch.schema.names}
            n_links = get["n_links"].values.to_numpy()
            links = np.frombuffer(pa.decompress(get["links"].as_py(), int(n_links.sum()) * 4, "zstd", asbytes=True), "<u4")
            answers = get["answers"].values
            count, best = (np.zeros(0, np.int64),) * 2 if answers is None else (answers.field(f).to_numpy(zero_copy_only=False) for f in ("count", "best"))
            ends = np.cumsum(n_links)
            sums = [np.r_[0, np.cumsum(values[links].astype(np.int64))] for values in (best, count)]
            per_text = [pa.array(s[ends] - s[ends - n_links]) for s in sums]
            fixed = [get[c].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays(fixed + per_text + [get["groups"].values], [f.split()[0] for f in RESULT_SCHEMA.split(", ")])


def align_tokens(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)
    for every row of ``docs``.

    ``byte_level`` is the file of the tokenizer that gives the A tokens of a
    space and the text, ``sentence_piece`` the model that gives the B tokens of
    the text. The count of a linked pair of ids is the number of rows that hold
    it. ``n_best`` counts the links whose count is the highest of their A id,
    ``count_sum`` adds up the counts of all links. ``groups_sha256`` digests the
    groups, written as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that
    the B tokens don't spell byte for byte, have no tokens: zeros and an empty
    digest. The A tokens must spell every text. Repeated rows count as rows of their own.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(byte_level, encoding="utf-8") as file, open(sentence_piece, "rb") as model:
        chunks = _chunks(docs, spark.sparkContext.broadcast(file.read()), spark.sparkContext.broadcast(model.read()))
    held = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "holders")))
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    marked = counts.select("pairs", "count", (F.col("count") == highest).cast("int").alias("best"))
    answers = (held.select("chunk", "pairs").join(marked, "pairs").groupBy("chunk")
               .agg(F.array_sort(F.collect_list(F.struct("pairs", "count", "best"))).alias("answers")))
    return chunks.drop("pairs", "holders").join(answers, "chunk", "left").mapInArrow(_score, RESULT_SCHEMA)
