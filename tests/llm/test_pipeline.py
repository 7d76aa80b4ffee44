import random

import corpus_pipeline


def read_back(spark, df, path):
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_stages_do_what_they_say(spark, tiny, scratch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    sizes = [docs.count()]
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = read_back(spark, stage(spark, docs, tiny), f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == columns
            assert docs.where("n_chars != length(text)").count() == 0
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] == sizes[5] > 0.3 * sizes[0]
    assert corpus_pipeline.run(spark, tiny).count() == docs.count()


def test_odd_rows(spark, tiny):
    """Rows made up for the test: repeated, null and missing ids and texts, and
    columns named like those that operators add."""
    r = random.Random(2)

    def words():
        return " ".join("w%d" % r.randrange(9999) for _ in range(300))

    same = words()
    rows = [(1, same), (1, same), (2, words()), (None, words()), (3, None), (4, ""), (5, words() + "\n" + same[:900])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' as lang", "1 as kept", "2 as component_id", "3 as chosen_id")
    expected = [[1, 1, 2, 5, None], [1, 2, 5, None], [1, 2, 5, None], [1, 2, 5, None]]
    for ids, (_, stage) in zip(expected, corpus_pipeline.STAGES):
        empty = docs.where("false")
        docs = stage(spark, docs, tiny).checkpoint()
        assert sorted((x.doc_id for x in docs.collect()), key=lambda x: (x is None, x)) == ids
        assert docs.columns == empty.columns
        assert stage(spark, empty, tiny).count() == 0
    assert docs.where("doc_id in (1, 5) and length(text) < 2500").count() == 2


def test_different_texts_stay_whatever_their_ids(spark, tiny):
    """Rows made up for the test: different texts without an id or with the same one."""
    r = random.Random(4)
    texts = [" ".join("w%d" % r.randrange(9999) for _ in range(300)) for _ in range(6)]
    docs = spark.createDataFrame(list(zip([None, None, None, 7, 7, 8], texts)) + [(None, texts[5])], "doc_id bigint, text string").selectExpr("*", "'en' as lang")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, tiny).checkpoint()
    assert sorted((x.text, x.doc_id or 0) for x in docs.collect()) == sorted(zip(texts, [0, 0, 0, 7, 7, 8]))


def test_repeated_strings_are_removed_without_a_second_look_at_the_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    cleaned = corpus_pipeline.remove_repeated_strings(spark, docs, tiny)
    assert not set(cleaned.inputFiles()) & set(docs.inputFiles())
    kept = [c for c in docs.columns if c not in ("text", "n_chars")]
    assert sorted(cleaned.select(kept).collect(), key=str) == sorted(docs.select(kept).collect(), key=str)
