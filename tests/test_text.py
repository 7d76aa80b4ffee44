"""Tokens, terms, markup cleaning, the view index and n-gram hashes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators import index as ix
from pagelex.operators import ngrams as ng
from pagelex.operators import tokens as tk

CLEANING = [
    ("Das '''Haus''' ist ein [[Gebäude|Bau]].", "Das Haus ist ein Bau."),
    ("A {{Box|x={{y|1}}}} B", "A B"),
    ('A<ref name="q"/> B<ref>Quelle</ref> C<!-- x -->', "A B C"),
    ("[[Datei:a.jpg|mini|Ein [[Haus]]]]Text [[Kategorie:Bau]]", "Text"),
    ("== Titel ==\n\n* [https://example.org Seite]\n* [[Baum]]e", "Titel\nSeite\nBaume"),
    ("A\n{|\n| x\n|}\nB", "A\nB"),
    ("a&nbsp;b<br/>c &amp;lt; <small>d</small>", "a b c &lt; d"),
    ("A {{offen", "A {{offen"),
    ("#WEITERLEITUNG [[Haus]]", "WEITERLEITUNG Haus"),
    ("", ""),
    (None, None),
]

CORPUS = [(1, "Das Haus ist das Haus."), (2, "Größe: das Haus!"), (3, "Baum"), (4, ""), (5, None)]


def corpus(spark):
    return spark.createDataFrame(CORPUS, "doc_id bigint, text string")


def test_clean_markup(spark):
    df = spark.createDataFrame([(r,) for r, _ in CLEANING], "raw string")
    got = [r[0] for r in df.select(tx.clean_markup("raw")).collect()]
    assert got == [e for _, e in CLEANING]


def test_nested_markup_is_gone(spark):
    """Markup made up for the test, nested deeper and mixed in more ways than usual."""
    cases = {
        "a " + "{{x|" * 9 + "deep" + "}}" * 9 + "b": "a b",
        "a {{box|\n{| class=x\n| cell {{y}}\n|}\n}} b": "a b",
        "a {{code|if (x) { y }}} b": "a } b",
        "a {{code|one { brace}} b": "a b",
        "a {|\n| {|\n| inner\n|}\n| tail\n|} b": "a b",
        "a [[Datei:x.jpg|thumb|see [http://x.example here] and [[Haus|house]]]] b": "a b",
        "a<ref\nname=x>note</ref> b<ref\n name=y /> c": "a b c",
        "a {{open [[Haus]] b": "a {{open Haus b",
        "long {{" + "word { " * 50_000 + "}} text": "long text",
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    assert [r[0] for r in df.select(tx.clean_markup("raw")).collect()] == list(cases.values())


def test_unclosed_comments_stay_linear(spark):
    # Made-up hostile input: many unclosed openers of lazy patterns.
    hostile = "<!--" * 2000 + "<ref>" * 2000 + "{|" * 2000
    df = spark.createDataFrame([(hostile,)], "raw string")
    out = df.select(tx.clean_markup("raw").alias("t")).first()["t"]
    assert out.startswith("<!--")


def test_tokens_keep_marks_and_case(spark):
    df = spark.createDataFrame([("Größe Größe x_y 42",)], "t string")
    assert df.select(tx.tokens("t")).first()[0] == ["Größe", "Größe", "x", "y", "42"]


def test_terms_unicode_lowercase(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΔΟΣ Σ ΣΑΣ",)], "t string")
    assert df.select(tx.terms("t")).first()[0] == ["i̇stanbul", "οδος", "σ", "σας"]


def test_view_index_matches_fixture(spark):
    docs = tk.by_document(corpus(spark))
    vi = {r["doc_id"]: [tuple(e) for e in r["view_index"]] for r in tk.view_index(docs).collect()}
    assert vi[1] == [(0, 0, 3), (1, 4, 8), (2, 9, 12), (3, 13, 16), (4, 17, 21)]
    assert vi[2] == [(0, 0, 5), (1, 7, 10), (2, 11, 15)]
    assert vi[3] == [(0, 0, 4)]
    assert vi[4] == [] and vi[5] == []


def test_view_index_slices_back_to_tokens(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    docs = tk.with_view_index(tk.by_document(arts))
    bad = docs.select("doc_id", "text", F.explode("view_index").alias("v")).where(
        F.substring("text", F.col("v.char_start") + 1, F.col("v.char_end") - F.col("v.char_start"))
        != F.try_element_at(tx.tokens("text"), F.col("v.pos") + 1))
    assert bad.count() == 0
    counts = docs.select(F.size("view_index").alias("a"), F.size(tx.tokens("text")).alias("b"))
    assert counts.where("a != b").count() == 0


def test_index_of_small_corpus(spark):
    postings = ix.build_postings(corpus(spark))
    nested = {r["term"]: [(p["doc_id"], list(p["positions"])) for p in r["doc_list"]]
              for r in ix.nest_postings(postings).collect()}
    assert nested == {
        "baum": [(3, [0])],
        "das": [(1, [0, 3]), (2, [1])],
        "größe": [(2, [0])],
        "haus": [(1, [1, 4]), (2, [2])],
        "ist": [(1, [2])],
    }
    js = {r["term"]: r["json"] for r in ix.index_json(ix.nest_postings(postings)).collect()}
    assert js["haus"] == '{"_id":"haus","doc_list":[[1,[1,4]],[2,[2]]]}'


def test_index_positions_cover_all_tokens(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    postings = ix.build_postings(arts)
    per_doc = postings.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("positions"))).alias("p"))
    sizes = arts.select("doc_id", F.size(tx.tokens("text")).alias("n"))
    bad = per_doc.join(sizes, "doc_id").where(F.col("p") != F.sequence(F.lit(0), F.col("n") - 1))
    assert bad.count() == 0


def test_two_gram_hashes(spark):
    arrays = ng.term_arrays(corpus(spark))
    table = ng.forward_reference(ng.hash_occurrences(ng.with_sizes(arrays, (2,))))
    got = {(r["doc_id"], r["hash"]): list(r["occurs"]) for r in table.collect()}
    md5 = lambda s: hashlib.md5(s.encode("utf-8")).hexdigest()
    assert got == {
        (1, md5("das haus")): [0, 3], (1, md5("haus ist")): [1], (1, md5("ist das")): [2],
        (2, md5("größe das")): [0], (2, md5("das haus")): [1],
    }
    assert md5("das haus") == "5672efc3a4b82459503154ac4bcd0efb"


@pytest.mark.parametrize("n", [1, 5, 7, 10])
def test_ngram_counts_law(spark, tiny, n):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    recs = ng.ngram_records(arts, (n,))
    total = recs.select("doc_id", F.aggregate(F.transform("hashes", lambda h: F.size(h["occurs"])),
                                             F.lit(0), lambda a, x: a + x).alias("k"))
    sizes = arts.select("doc_id", F.size(tx.tokens("text")).alias("t"))
    joined = sizes.join(total, "doc_id", "left").fillna(0, ["k"])
    assert joined.where(F.col("k") != F.greatest(F.lit(0), F.col("t") - n + 1)).count() == 0


def test_ngram_size_guard(spark):
    with pytest.raises(ValueError):
        ng.with_sizes(ng.term_arrays(corpus(spark)), (0,))


def test_length_quantiles_rank_within_one_percent(spark, data_dir):
    import regex
    arts = spark.read.parquet(f"{data_dir}/sf0.1/article_store.parquet").select("doc_id", "text")
    counts = sorted(len(regex.findall(r"[\p{L}\p{M}\p{N}]+", t)) if t else 0
                    for t in arts.toPandas().text)
    n = len(counts)
    got = {r["q"]: r["tokens"] for r in tk.token_count_quantiles(arts).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo = sum(c < v for c in counts)
        hi = sum(c <= v for c in counts)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_markup_residue_brute_force(spark, odd):
    arts = spark.read.parquet(f"{odd}/article_store.parquet").select("doc_id", "text")
    got = {r["doc_id"]: (list(r["kinds"]), r["count"]) for r in tk.markup_residue(arts).collect()}
    want = {}
    for d, t in zip(*[arts.toPandas()[c] for c in ("doc_id", "text")]):
        if not t:
            continue
        kinds = sorted(m for m in tk.MARKUP_MARKERS if m in t)
        if kinds:
            want[d] = (kinds, sum(t.count(m) for m in tk.MARKUP_MARKERS))
    assert got == want


def test_thousands_of_nested_brackets(spark):
    """Markup made up for the test: deep templates, and brackets that never close."""
    deep = "a " + "{{x|" * 3000 + "}}" * 3000 + " b"
    crossed = "{{ " * 3000 + "word" + " |}" * 3000
    rows = spark.createDataFrame([(1, deep), (2, crossed), (3, None)], "i int, raw string")
    got = {r.i: r.text for r in rows.select("i", tx.clean_markup("raw").alias("text")).collect()}
    assert got == {1: "a b", 2: crossed, 3: None}
