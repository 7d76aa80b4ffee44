import random
import zlib

import pytest

from pagelex.llm import plans, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents: the toxic ones hold one of a few made-up words."""
    r = random.Random(1)
    words = ["".join(r.choices("abcdeilnorst", k=r.randrange(2, 9))) for _ in range(600)]
    rows, labels = [], []
    for k in range(700):
        text = r.choices(words, k=r.randrange(5, 120))
        toxic = int(k % 4 == 0)
        if toxic:
            text.insert(r.randrange(len(text)), r.choice(["Zorgblat!", "quixnarg", "VUMPF"]))
        rows.append((k, " ".join(text), 1))
        labels.append((k, toxic))
    rows += [(900, None, 1), (901, "", 1), (None, "vumpf", 1), (3, rows[3][1], 1), (902, "calm words " * 40_000, 1)]
    return (spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"),
            spark.createDataFrame(labels + [(3, 0), (None, 1), (5, None)], "doc_id bigint, toxic int"), dict(labels))


def test_held_out_documents_are_told_apart(tables):
    docs, labels, truth = tables
    got = toxicity.score_documents(docs, labels).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    tested = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in tested) > 0.9 * len(tested) > 90


def test_no_labels_and_no_documents(tables):
    docs, labels, _ = tables
    assert toxicity.score_documents(docs.limit(3), labels.where("false")).count() == 3
    assert toxicity.score_documents(docs.where("false"), labels).count() == 0


def test_query_runs(spark, tiny):
    got = plans.toxicity_scores(spark, tiny)
    assert got.count() == spark.read.parquet(f"{tiny}/documents.parquet").count()
