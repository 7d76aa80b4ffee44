import math
from collections import Counter

from pagelex.operators import index as ix
from pagelex.operators import related


def plain_related(postings, k=10):
    """{(doc_id, rank): (related_id, similarity)} from all pairs."""
    tf, df = {}, Counter()
    for r in postings:
        tf.setdefault(r.doc_id, {})[r.term] = len(r.positions)
        df[r.term] += 1
    weights = {d: {t: c * math.log(len(tf) / df[t]) for t, c in words.items() if df[t] < len(tf)} for d, words in tf.items()}
    lengths = {d: math.sqrt(sum(w * w for w in words.values())) for d, words in weights.items()}
    out = {}
    for a, words in weights.items():
        found = []
        for b, others in weights.items():
            if a != b and lengths[a] and lengths[b]:
                similarity = sum(w * others[t] for t, w in words.items() if t in others) / lengths[a] / lengths[b]
                found.append((-round(similarity, 9), b))
        out |= {(a, i): (b, -s) for i, (s, b) in enumerate(sorted(x for x in found if x[0] < 0)[:k], 1)}
    return out


def same(rows, want):
    got = {(r.doc_id, r.rank): (r.related_id, r.similarity) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    wrong = [key for key in want if abs(got[key][1] - want[key][1]) > 2e-9]
    moved = [key for key in want if got[key][0] != want[key][0]]
    # Sums in another order may swap two articles that are equal but for rounding.
    assert not wrong and len(moved) <= len(want) // 1000


def test_copies_and_articles_without_weight(spark):
    """Texts made up for the test: 30 copies, some in another word order."""
    texts = ["the red fox", "fox THE red"] * 15 + ["the red hen", "the", None, "", "the blue whale", "the blue hen hen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    postings = ix.build_postings(docs)
    for k in (1, 3, 10):
        got = related.related_articles(postings, k).collect()
        same(got, plain_related(postings.collect(), k))
    assert [r.related_id for r in got if r.doc_id == 2] == [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert related.related_articles(postings.where("false")).count() == 0


def test_pairs_are_not_kept_beyond_the_best(spark):
    """Texts made up for the test: 60 articles that all share a word with each other."""
    docs = spark.createDataFrame([(i, f"common word{i}") for i in range(60)] + [(60, "other")], "doc_id bigint, text string")
    postings = ix.build_postings(docs)
    weights = related.class_weights(postings, related.classes(postings))
    assert related.similar_classes(weights, 2).count() == 60 * 2
