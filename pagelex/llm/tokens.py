"""Token ids of whole texts.

The tokenizer file is read once where the job is defined and broadcast, so
executors need no copy of it. Tokenizers that drop white space give a text
the ids of its words one after another; for them each distinct word is
encoded once per worker and the texts are put together from those ids.
"""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Distinct words whose ids a worker keeps; beyond that it forgets those that it met longest ago.
CACHED_WORDS = 300_000
#: Marks that end a word without changing how its letters are encoded. The
#: apostrophe is not among them: it can start a contraction.
CLOSING_MARKS = string.punctuation.replace("'", "")

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word with a tokenizer that lower-cases, drops
    white space, separates letters from marks and ends every word with a
    token that carries the suffix of its definition.

    Words of letters only are encoded many at a time in one text, whose ids
    are cut after each closing token; all others are encoded one by one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Put the ids of new words of letters into the cache."""
        for start in range(0, len(words), 2_000):
            part = words[start:start + 2_000]
            found = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
            if len(ends) != len(part):
                raise ValueError("the tokenizer does not close each word with one token")
            raw = ids.tobytes()
            self.cache.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.cache) > CACHED_WORDS // 2:
            self.cache, self.older = {}, self.cache
        stems, others = [], []
        for word in words:
            stem = word.rstrip(CLOSING_MARKS)
            tail = word[len(stem):]
            # The tokenizer composes letters first, which splits some into a letter and a mark.
            stem = stem.lower() if stem.isascii() else unicodedata.normalize("NFC", stem)
            if not stem.isalpha() or "\u0130" in stem:  # its lower case has a mark beside the letter
                stem, tail = "", word
            stems.append(stem)
            others.append(tail)
        cache, older = self.cache, self.older
        new = [w for w in dict.fromkeys(stems) if w and w not in cache]
        cache.update((w, older[w]) for w in new if w in older)
        self._learn([w for w in new if w not in older])
        rest, tails = [w for w in dict.fromkeys(others) if w], {"": b""}
        for start in range(0, len(rest), 2_000):
            part = rest[start:start + 2_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            tails.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found))
        return [(cache[a] if a else b"") + tails[b] for a, b in zip(stems, others)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
        """The ids of each text (null: an empty one), then ``end_id``."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(ids), "<u4")
        at = words.indices.to_numpy(zero_copy_only=False)
        each = sizes[at]
        ends = np.cumsum(each)
        out = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[at] - ends + each, each)]
        # Where each text ends, counted in words and then in ids.
        last = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], last)).astype(np.int64)]
        end = np.array([] if end_id is None else [end_id], "<u4")
        del lists, words, at, each, ends
        # Arrow keeps freed memory for itself; other processes of the executor need it.
        pa.default_memory_pool().release_unused()
        for a, b in zip(bounds, bounds[1:]):
            yield np.concatenate((out[a:b], end))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer definition in the file ``path``, for the workers."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition: Broadcast) -> WordEncoder:
    """This worker's encoder for a broadcast definition."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition.value)
    return _encoders[key]
