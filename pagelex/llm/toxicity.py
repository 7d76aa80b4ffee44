"""Toxicity scores of whole documents.

Every document is read in overlapping windows of words. A word enters as the
sum of two vectors: its own, if it is frequent enough to have one, and the mean
of those of its character trigrams. A gated recurrent network reads a window
in both directions; attention pools its states into one logit. A document is
as toxic as its most toxic window, so one passage in a long text is enough.

The network is trained in numpy on a bounded sample of labelled documents. In
each step it scores all windows of a few documents and learns from the highest
window of each. A label thus needs no mark where the toxic passage is.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.llm.nets import Adam, Gru, sigmoid
from pagelex.llm.workers import prepare, slices

#: Words of a window, and how far apart windows start.
WINDOW, STRIDE = 24, 12
#: Length of word vectors, and of the network's state in each direction.
VECTOR, STATE = 12, 8
TRIGRAMS = 4096
#: Documents to learn from, at most, that are not toxic and that are.
MAX_LABELLED = (3000, 1000)
#: Labelled documents that must have a word before it gets a vector.
MIN_DOCUMENTS = 5

Weights = dict[str, np.ndarray]


@dataclass
class Texts:
    """Texts as numbers of their distinct words; the last number is a gap."""

    words: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    trigrams: np.ndarray
    trigram_starts: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, and where each text's windows begin.
        A text has at least one, and its last one ends with the text."""
        sizes = np.diff(np.r_[0, self.ends])
        number = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        first = np.cumsum(number) - number
        of = np.repeat(np.arange(len(sizes)), number)
        start = np.minimum((np.arange(number.sum()) - first[of]) * STRIDE, np.maximum(sizes[of] - WINDOW, 0))
        at = start[:, None] + np.arange(WINDOW)
        inside = at < sizes[of][:, None]
        at = np.where(inside, at + (self.ends - sizes)[of][:, None], 0)
        gap = len(self.hashes)
        return np.where(inside, self.words[at] if len(self.words) else gap, gap), first

    def letters(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Trigrams of the given words, one word after another, and how many
        each has."""
        sizes = np.diff(np.r_[self.trigram_starts, len(self.trigrams)])[used]
        return self.trigrams[np.repeat(self.trigram_starts[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def read(texts: pa.Array) -> Texts:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    raw = encoded.indices.to_numpy(zero_copy_only=False)
    bare = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, characters=string.punctuation))
    distinct = bare.dictionary_encode()
    known = distinct.dictionary
    blank = pc.equal(known, "").to_numpy(zero_copy_only=False)
    number = distinct.indices.to_numpy(zero_copy_only=False)[raw] if len(raw) else raw
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    solid = ~blank[number] if len(raw) else np.zeros(0, bool)
    ends = np.r_[0, np.cumsum(solid)][np.cumsum(lengths)]
    marked = pc.binary_join_element_wise("^", known, "$$", "").cast(pa.binary())
    data = np.frombuffer(b"".join(marked.to_pylist()), "u1").astype(np.int64)
    sizes = pc.binary_length(marked).to_numpy(zero_copy_only=False)
    codes = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 // 16 % TRIGRAMS if len(data) else data
    last = np.cumsum(sizes)
    inner = np.ones(len(codes) + 2 * (len(data) > 0), bool)
    inner[last - 1] = inner[last - 2] = False
    return Texts(number[solid], ends, np.array([xxhash.xxh64_intdigest(w) for w in known.to_pylist()], "u8"),
                 codes[inner[:len(codes)]], last - sizes - 2 * np.arange(len(sizes)))


def _rows(hashes: np.ndarray, weights: Weights) -> np.ndarray:
    """The row of each word among the word vectors; row 0 belongs to all words
    without a vector of their own."""
    known = weights["vocabulary"]
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place + 1, 0)


def _vectors(texts: Texts, used: np.ndarray, rows: np.ndarray, weights: Weights) -> np.ndarray:
    """Vectors of the used words, and zeros for a gap at the end."""
    out = np.zeros((len(used) + 1, VECTOR), np.float32)
    if len(used):
        codes, sizes = texts.letters(used)
        out[:-1] = np.add.reduceat(weights["trigrams"][codes], np.cumsum(sizes) - sizes) / sizes[:, None] + weights["words"][rows[used]]
    return out


def _directions(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = inputs.shape[-1] // 2
    return inputs[..., :half], inputs[::-1, :, half:]


def _pooled(states: np.ndarray, gap: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the words of each window; gaps get none."""
    scores = np.where(gap, -1e9, states @ weights["attention"])
    shares = np.exp(scores - scores.max(0)) * ~gap
    shares /= np.maximum(shares.sum(0), 1e-9)
    return np.einsum("tb,tbh->bh", shares, states), shares


def window_logits(windows: np.ndarray, inputs: np.ndarray, weights: Weights, rows: int = 4096) -> np.ndarray:
    """The logit of each window; ``inputs`` are the gates of each word."""
    out = np.empty(len(windows), np.float32)
    for start in range(0, len(windows), rows):
        words = windows[start:start + rows].T
        ahead, back = _directions(inputs[words])
        states = np.concatenate((Gru().forward(ahead, weights["ahead"]), Gru().forward(back, weights["back"])[::-1]), 2)
        pooled, _ = _pooled(states, words == len(inputs) - 1, weights)
        out[start:start + rows] = pooled @ weights["out"] + weights["bias"][0]
    return out


def score(texts: pa.Array, weights: Weights) -> np.ndarray:
    """The toxicity of each text, between 0 and 1."""
    data = read(texts)
    windows, first = data.windows()
    vectors = _vectors(data, np.arange(len(data.hashes)), _rows(data.hashes, weights), weights)
    logits = window_logits(windows, vectors @ weights["project"] + weights["gates"], weights)
    return sigmoid(np.maximum.reduceat(logits, first).astype(np.float64))


def _gradients(words: np.ndarray, toxic: np.ndarray, vectors: np.ndarray, weights: Weights) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean log loss of one window of each document: those of
    the weights, and those of the word vectors."""
    words = words.T
    gap = words == len(vectors) - 1
    inputs = (vectors @ weights["project"] + weights["gates"])[words]
    ahead, back = Gru(), Gru()
    left, right = _directions(inputs)
    states = np.concatenate((ahead.forward(left, weights["ahead"], True), back.forward(right, weights["back"], True)[::-1]), 2)
    pooled, shares = _pooled(states, gap, weights)
    error = ((sigmoid(pooled @ weights["out"] + weights["bias"][0]) - toxic) / len(toxic)).astype(np.float32)
    d_pooled = error[:, None] * weights["out"]
    d_share = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = shares * (d_share - (shares * d_share).sum(0))
    d_states = shares[:, :, None] * d_pooled + d_score[:, :, None] * weights["attention"]
    d_ahead, g_ahead = ahead.backward(d_states[:, :, :STATE])
    d_back, g_back = back.backward(d_states[::-1, :, STATE:])
    d_inputs = np.concatenate((d_ahead, d_back[::-1]), 2).reshape(-1, inputs.shape[-1])
    d_gates = np.zeros((len(vectors), inputs.shape[-1]), np.float32)
    np.add.at(d_gates, words.reshape(-1), d_inputs)
    return {"ahead": g_ahead, "back": g_back, "attention": np.einsum("tb,tbh->h", d_score, states), "out": error @ pooled,
            "bias": error.sum(keepdims=True), "project": vectors.T @ d_gates, "gates": d_gates.sum(0)}, d_gates @ weights["project"].T


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, batch: int = 64, seed: int = 7) -> Weights:
    """Weights of the network from labelled texts; ``toxic`` holds 0 and 1."""
    random = np.random.default_rng(seed)
    data = read(texts)
    windows, first = data.windows()
    last = np.r_[first[1:], len(windows)]
    sizes = np.diff(np.r_[0, data.ends])
    pairs = np.unique(np.stack((data.words, np.repeat(np.arange(len(sizes)), sizes))), axis=1)
    held = [np.bincount(pairs[0][toxic[pairs[1]] == label], minlength=len(data.hashes)) for label in (0, 1)]
    frequent = np.flatnonzero(held[0] + held[1] >= MIN_DOCUMENTS)
    frequent = frequent[np.argsort(data.hashes[frequent])]

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    weights = {"words": normal(len(frequent) + 1, VECTOR, scale=0.1), "trigrams": normal(TRIGRAMS, VECTOR, scale=0.1),
               "project": normal(VECTOR, 6 * STATE, scale=0.4), "gates": np.zeros(6 * STATE, np.float32),
               "ahead": normal(STATE, 3 * STATE, scale=0.3), "back": normal(STATE, 3 * STATE, scale=0.3),
               "attention": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3), "bias": np.full(1, -1, np.float32)}
    weights["words"][0] = 0
    # Words start from how much more often toxic documents have them.
    share = [(h[frequent] + 0.5) / (np.count_nonzero(toxic == label) + 1) for label, h in enumerate(held)]
    weights["words"][1:, 0] = np.clip(np.log(share[1] / share[0]), -1, 4)
    adam = Adam(weights, 0.01)
    weights = weights | {"vocabulary": data.hashes[frequent]}
    rows = _rows(data.hashes, weights)
    for epoch in range(epochs):
        order = random.permutation(len(sizes))
        adam.rate = 0.01 * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            own = np.concatenate([windows[first[i]:last[i]] for i in chosen])
            used, own = np.unique(np.append(own, len(data.hashes)), return_inverse=True)
            used, own = used[:-1], own[:-1].reshape(-1, WINDOW)
            vectors = _vectors(data, used, rows, weights)
            logits = window_logits(own, vectors @ weights["project"] + weights["gates"], weights)
            ends = np.cumsum(last[chosen] - first[chosen])
            best = [a + logits[a:b].argmax() for a, b in zip(np.r_[0, ends[:-1]], ends)]
            gradients, change = _gradients(own[best], toxic[chosen], vectors, weights)
            gradients |= {"words": np.zeros_like(weights["words"]), "trigrams": np.zeros_like(weights["trigrams"])}
            seen = np.unique(own[best])  # only words of the chosen windows have taught anything
            seen = seen[seen < len(used)]
            np.add.at(gradients["words"], rows[used[seen]], change[seen])
            gradients["words"][0] = 0
            codes, number = data.letters(used[seen])
            np.add.at(gradients["trigrams"], codes, np.repeat(change[seen] / number[:, None], number, 0))
            adam.step(gradients)
    return weights


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, max_labelled: tuple[int, int] = MAX_LABELLED) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    One part in ``folds`` of the documents, by the CRC-32 of the doc_id as
    text, is held out: its labels are never learnt. Of the others, at most
    ``max_labelled`` labelled documents of each kind are drawn by a hash of
    their id and brought to one process for training. Null and empty texts get
    the score of a text without words; a row without a doc_id is not held out.
    Without labels of both kinds, every score is that of an untrained network.
    """
    spark = docs.sparkSession
    prepare(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in enumerate(max_labelled)]
    # The ids are as many as ``max_labelled`` says, so they may go to every task.
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
              .dropDuplicates(["doc_id"]).select("doc_id", "toxic", "text").toArrow().sort_by("doc_id"))
    weights = spark.sparkContext.broadcast(train(sample["text"].combine_chunks(), sample["toxic"].to_numpy()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found = score(part.column("text"), weights.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(found),
                                                  pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"), F.col("text").alias("text"))
            .mapInArrow(judge, "doc_id bigint, held_out boolean, score double, predicted int"))
