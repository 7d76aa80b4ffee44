import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagelex.llm import packing, plans, shards, tokens
from pagelex.llm.workers import slices

SCHEMA = "doc_id bigint, text string, source string, ids string"


def encoded(text):
    tokenizer = Tokenizer.from_file(shards.default_tokenizer())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the tests: repeated and missing keys, null, empty and odd
    texts, one long text, and a column named like an output."""
    texts = ["", None, " a  b ", "x<|endoftext|>y don't", "İstanbul ΑΣ été 1,2 (ok)...", "same", "same",
             "स\u095cक, হ\u09df. \ufb2aלום I\u0307zmir e\u0301te\u0301"]
    rows = [(i * 3, t, "s", "clash") for i, t in enumerate(texts)] + [
        (3, "again", None, "clash"), (None, "no key", "s", None), (None, None, "s", None),
        (-5, "word, other! " * 4000, "s", "clash")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_store_returns_every_document_in_key_order(spark, docs, scratch):
    shards.write_store(docs, scratch + "/store", shards.default_tokenizer(), shard_ids=50)
    got = [tuple(r) for r in shards.stored_documents(spark, scratch + "/store").collect()]
    rows = [(r.doc_id, encoded(r.text)) for r in docs.collect()]
    assert sorted((k is not None, k or 0, n, c) for k, _, n, c in got) == sorted(
        (k is not None, k or 0, len(x), zlib.crc32(x.tobytes())) for k, x in rows)
    start = 0
    for key, at, n, _ in sorted(got, key=lambda r: r[1]):
        assert at == start
        start += n
    keys = [k for k, *_ in sorted(got, key=lambda r: r[1])]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))


def test_lookup_by_key(spark, docs, scratch):
    shards.write_store(docs, scratch + "/store", shards.default_tokenizer(), shard_ids=50)
    got = shards.read_documents(spark, scratch + "/store", [3, 9, 4, 10_000]).collect()
    want = [(r.doc_id, encoded(r.text).tolist()) for r in docs.collect() if r.doc_id in (3, 9)]
    assert sorted((r.doc_id, r.ids) for r in got) == sorted(want)


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000))
    index = shards.KeyIndex.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    shards.write_store(none, scratch + "/store", shards.default_tokenizer())
    assert shards.stored_documents(spark, scratch + "/store").count() == 0
    assert packing.pack(none, shards.default_tokenizer()).count() == 0


@pytest.mark.parametrize("capacity", [7, 64])
def test_packed_pieces_cover_documents_and_fill_sequences(docs, capacity):
    got = packing.pack(docs, shards.default_tokenizer(), capacity).collect()
    want = []
    for r in docs.collect():
        ids = encoded(r.text)
        want += [(str(r.doc_id), i, s, len(ids[s:s + capacity]), zlib.crc32(ids[s:s + capacity].tobytes()))
                 for i, s in enumerate(range(0, len(ids), capacity))]
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == sorted(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in got) // capacity) + 2


def test_large_pieces_are_matched():
    _, made = packing.plan({60: 3, 40: 3, 35: 2, 65: 2, 5: 1}, 100)
    assert made == 6


@pytest.mark.parametrize("counts", [
    {2500: 4, 1590: 1, 1580: 1, 1570: 1, 1400: 2},
    {4096: 2, 3000: 50, 1096: 3, 1090: 40, 1400: 7, 1366: 1, 900: 5, 3: 1000},
])
def test_plan_places_every_piece_in_a_free_space(counts):
    rows, made = packing.plan(counts, 4096)
    sequences = {}
    for length, number in counts.items():
        own = [r for r in rows.tolist() if r[0] == length]
        for (_, start, first, offset, each), end in zip(own, [r[1] for r in own[1:]] + [number]):
            for i in range(end - start):
                sequences.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert sum(map(len, sequences.values())) == sum(counts.values())
    assert sorted(sequences) == list(range(made))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


def test_queries_run(spark, tiny):
    stored, packed = plans.token_store(spark, tiny), plans.packed_sequences(spark, tiny)
    assert stored.agg({"n_tokens": "sum"}).first() == packed.agg({"length": "sum"}).first()
    assert stored.count() == packed.select("doc_id").distinct().count()


def test_encoder_keeps_few_words_and_the_recent_ones(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    with open(shards.default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    # Made-up texts of new words, with one word that all of them have.
    texts = ["often " + " ".join(f"{chr(97 + i)}{chr(97 + k)}word" for k in range(8)) for i in range(20)]
    for text in texts:
        ids, = encoder.encode(pa.array([text]), 1)
        assert ids.tolist() == encoded(text).tolist()
        assert "often" in encoder.cache and len(encoder.cache) + len(encoder.older) <= 40


def test_long_batches_are_encoded_in_small_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * (1 << 20)] * 6)], ["text"])
    assert [part.num_rows for part in slices(batch, "text")] == [2, 2, 2]
