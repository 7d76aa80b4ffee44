import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pagelex.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, SENTENCE_PIECE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain(rows):
    """The same result from all token ranges compared with each other."""
    a_side = Tokenizer.from_file(BYTE_LEVEL)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=SENTENCE_PIECE)
    letters = alignment.byte_letters()

    def ranges(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return b"".join(d for _, d in tokens), out

    found = []
    for doc_id, text in rows:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False) if text else None
        spelt_a, a = ranges([(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else [])
        spelt_b, b = ranges([(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
                             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]])
        if not text or not spelt_a == spelt_b == b" " + text.encode():
            a = b = []
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        found.append((doc_id, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in found]


def test_equals_plain_version(spark, tiny, monkeypatch):
    """A few documents, and texts made up for the test."""
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(alignment, "PART_BYTES", 6_000)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").where("length(text) < 3000").limit(60).collect()]
    rows += [(-1, None), (-2, ""), (None, "no id"), (-3, "<|endoftext|> <s> </s><0x0A>"), (-4, "näive ▁ café \U0001f600你好"),
             (-5, "two  spaces\n\nand lines"), (-6, " "), (-7, "x" * 4000), (-8, "same"), (-8, "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as chunk", "2 as pairs")
    got = [tuple(r) for r in alignment.align_tokens(docs, BYTE_LEVEL, SENTENCE_PIECE).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)
    assert alignment.align_tokens(docs.where("false"), BYTE_LEVEL, SENTENCE_PIECE).count() == 0
    assert alignment.align_tokens(docs.where("doc_id = -1"), BYTE_LEVEL, SENTENCE_PIECE).count() == 1


def test_very_long_text(spark):
    """A text made up for the test, longer than a chunk's part."""
    docs = spark.createDataFrame([(1, "word and Wort " * 150_000)], "doc_id bigint, text string")
    row = alignment.align_tokens(docs, BYTE_LEVEL, SENTENCE_PIECE).first()
    assert row.n_groups <= min(row.n_a, row.n_b) and row.count_sum == row.n_links > 0
