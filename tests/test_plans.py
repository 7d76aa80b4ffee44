"""Physical plans keep per-document work on one shuffle by doc_id."""

from pagelex.operators import index as ix
from pagelex.operators import ngrams as ng
from pagelex.operators import tokens as tk
from pagelex.plans import corpus, dump


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_postings_need_one_shuffle(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    ex = exchanges(ix.build_postings(arts))
    assert len(ex) == 1 and "hashpartitioning(doc_id" in ex[0]


def test_ngram_records_need_one_shuffle(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    ex = exchanges(ng.ngram_records(arts, (5, 7, 10)))
    assert len(ex) == 1 and "hashpartitioning(doc_id" in ex[0]


def test_view_index_needs_one_shuffle(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")
    ex = exchanges(tk.view_index(tk.by_document(arts)))
    assert len(ex) == 1 and "hashpartitioning(doc_id" in ex[0]


def test_no_text_is_shuffled_for_words_and_titles(spark, tiny):
    for query in (corpus.display_tokens, corpus.index_keys, corpus.lookup_term, corpus.lookup_terms, corpus.prefix_lookup,
                  corpus.term_statistics, corpus.top_terms, corpus.stopword_candidates, dump.redirect_targets):
        plan = query(spark, tiny)._jdf.queryExecution().executedPlan()
        nodes = [plan]
        while nodes:
            node = nodes.pop()
            if "Exchange" in node.nodeName():
                assert not {"text", "raw_text"} & {a.split("#")[0] for a in node.output().mkString(" ").split()}, query.__name__
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
            if node.nodeName() == "AdaptiveSparkPlan":
                nodes.append(node.initialPlan())


def test_records_and_ranges_need_no_row_for_each_word(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/article_store.parquet").select("doc_id", "text")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "posexplode" not in plan(ng.ngram_records(arts, (5, 7, 10)))
    assert "posexplode" not in plan(tk.view_index(arts))
