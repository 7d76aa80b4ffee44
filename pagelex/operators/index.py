"""The positional inverted index: build, nest, flatten, merge and read.

The stored form is *flat postings*, one row per (term, doc_id) with the
term's positions in that document. A nested entry per word (``doc_list``)
is derived from it only where a caller needs that shape: for a very
frequent word the nested row holds every posting of the word, which no
partitioning can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators import tokens as tk

def document_postings(keys: DataFrame) -> DataFrame:
    """(term, doc_id, positions) from (doc_id, pos, term) rows.

    Positions ascend. When ``keys`` comes from documents partitioned by
    ``doc_id``, this aggregation runs without a shuffle.
    """
    return (keys.groupBy("doc_id", "term")
            .agg(F.sort_array(F.collect_list("pos")).alias("positions"))
            .select("term", "doc_id", "positions"))


def build_postings(docs: DataFrame, stop_words=(), text_col: str = "text",
                   partitions: int | None = None) -> DataFrame:
    """Flat positional index of ``docs`` (doc_id, text).

    Documents are partitioned by ``doc_id`` once; tokenizing and gathering
    each term's positions per document then happen in the same stage.
    """
    local = tk.by_document(docs.select("doc_id", text_col), partitions)
    return document_postings(tk.index_keys(local, stop_words, text_col))


def postings_per_document(postings: DataFrame) -> DataFrame:
    """(doc_id, entries): each document's terms with positions, by term."""
    entry = F.struct("term", "positions")
    return postings.groupBy("doc_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def nest_postings(postings: DataFrame, distinct: bool = True) -> DataFrame:
    """(term, doc_list): one nested entry per term.

    ``doc_list`` holds the distinct (doc_id, positions) pairs, sorted by
    doc_id and then by positions element by element. Exact repeats are
    removed first, on the full (term, doc_id, positions) key, so a frequent
    term's rows spread over all tasks before they are nested. Postings
    built from documents are unique by construction; ``distinct=False``
    skips that shuffle for them.
    """
    rows = postings.select("term", "doc_id", "positions")
    if distinct:
        rows = rows.dropDuplicates()
    return rows.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "positions"))).alias("doc_list"))


def flatten_index(index: DataFrame) -> DataFrame:
    """(term, doc_id, positions): one row per element of each doc_list,
    as stored (order, repeats and empty lists kept)."""
    return index.select("term", F.inline("doc_list")).select("term", "doc_id", "positions")


def posting_sizes(index: DataFrame) -> DataFrame:
    """Per nested entry: postings, total positions, the largest positions
    list and the postings without positions. No shuffle."""
    sizes = F.transform("doc_list", lambda p: F.size(p["positions"]))
    return index.select(
        "term",
        F.size("doc_list").cast("int").alias("postings"),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, s: a + s).alias("positions"),
        F.coalesce(F.array_max(sizes), F.lit(0)).cast("int").alias("max_positions"),
        F.size(F.filter(sizes, lambda s: s == 0)).cast("int").alias("empty_postings"),
    )


def normalize_upserts(upserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an upsert feed into (postings, rejected).

    Rows with a null term, doc_id or positions are rejected with a reason;
    the others become (term, doc_id, positions) with the term lowercased
    (not trimmed, not normalised) and positions in the order sent.
    """
    bad = F.col("term").isNull() | F.col("doc_id").isNull() | F.col("positions").isNull()
    reason = (F.when(F.col("term").isNull(), "null_term")
              .when(F.col("doc_id").isNull(), "null_doc_id")
              .otherwise("null_positions"))
    rejected = upserts.where(bad).withColumn("reason", reason)
    postings = upserts.where(~bad).select(tx.term("term").alias("term"), "doc_id", "positions")
    return postings, rejected


def merge_postings(*parts: DataFrame) -> DataFrame:
    """Set union of flat postings: one row per distinct (term, doc_id,
    positions). Repeats and replays add nothing, the same doc_id with other
    positions is another posting, nothing is removed. The result does not
    depend on row order or on how the parts are cut."""
    merged = parts[0].select("term", "doc_id", "positions")
    for p in parts[1:]:
        merged = merged.unionByName(p.select("term", "doc_id", "positions"))
    return merged.dropDuplicates()


def upsert_index(upserts: DataFrame) -> DataFrame:
    """Apply an upsert feed to an empty index: nested entries per term."""
    postings, _ = normalize_upserts(upserts)
    return nest_postings(postings)


def term_statistics(postings: DataFrame) -> DataFrame:
    """(term, df, cf): documents holding the term and its total occurrences.

    Partial aggregation runs before the shuffle, so a very frequent term
    sends one row per task, not one per posting.
    """
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum(F.size("positions")).cast("bigint").alias("cf"))


def text_term_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(term, df, cf) as ``term_statistics`` gives them, straight from texts.

    Each text yields all its terms once for ``cf`` and its distinct ones once
    for ``df``. They are summed where the text is read, so no text and no
    posting is shuffled, only partial sums.
    """
    # A column of its own, so that a text is tokenized once and not for each
    # generated row.
    words = docs.select(tx.terms(text_col).alias("terms"))
    once = F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("d"), F.lit(0).alias("c")))
    each = F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(0).alias("d"), F.lit(1).alias("c")))
    return (words.select(F.concat(once, each).alias("rows")).select(F.inline("rows"))
            .groupBy("term").agg(F.sum("d").alias("df"), F.sum("c").alias("cf")))


def having_terms(rows: DataFrame, words) -> DataFrame:
    """Rows whose ``term`` is one of ``words`` (lowercased)."""
    return rows.where(F.array_contains(F.array(*[F.lower(F.lit(w)) for w in words]), F.col("term")))


def having_prefix(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows whose ``term`` starts with ``prefix`` (lowercased), by code points."""
    return rows.where(F.col("term").startswith(F.lower(F.lit(prefix))))


def lookup_term(postings: DataFrame, word: str) -> DataFrame:
    """Postings of one word (lowercased); pushed down to the Parquet scan
    of a stored index as an equality filter."""
    return postings.where(F.col("term") == F.lower(F.lit(word)))


def lookup_terms(postings: DataFrame, words) -> DataFrame:
    """(term, documents, occurrences) for each of ``words`` in the index."""
    return (having_terms(postings, words)
            .groupBy("term").agg(F.count(F.lit(1)).alias("documents"),
                                 F.sum(F.size("positions")).cast("bigint").alias("occurrences")))


def prefix_lookup(postings: DataFrame, prefix: str) -> DataFrame:
    """(term, documents, occurrences) for each term starting with ``prefix``
    (lowercased), compared by code points."""
    return (having_prefix(postings, prefix)
            .groupBy("term").agg(F.count(F.lit(1)).alias("documents"),
                                 F.sum(F.size("positions")).cast("bigint").alias("occurrences")))


def index_json(index: DataFrame) -> DataFrame:
    """(term, json) in the stored document shape
    ``{"_id":TERM,"doc_list":[[DOC_ID,[POS,...]],...]}``, order as given."""
    pair = lambda p: F.concat(F.lit("["), p["doc_id"].cast("string"), F.lit(","),
                              F.to_json(p["positions"]), F.lit("]"))
    doc_list = F.concat(F.lit("["), F.array_join(F.transform("doc_list", pair), ","), F.lit("]"))
    js = F.concat(F.lit('{"_id":'), tx.json_string("term"), F.lit(',"doc_list":'), doc_list, F.lit("}"))
    return index.select("term", js.alias("json"))


def reconcile(snapshot_postings: DataFrame, rebuilt_postings: DataFrame) -> DataFrame:
    """Per term: postings in both, only in the snapshot, only in the rebuild.

    Both sides are tagged and grouped on the full posting key, then counted
    per term; no join, and partial aggregation keeps frequent terms cheap.
    """
    s = snapshot_postings.select("term", "doc_id", "positions", F.lit(1).alias("s"), F.lit(0).alias("r"))
    r = rebuilt_postings.select("term", "doc_id", "positions", F.lit(0).alias("s"), F.lit(1).alias("r"))
    per = s.unionByName(r).groupBy("term", "doc_id", "positions").agg(
        F.max("s").alias("s"), F.max("r").alias("r"))
    return per.groupBy("term").agg(
        F.sum(F.when((F.col("s") == 1) & (F.col("r") == 1), 1).otherwise(0)).cast("bigint").alias("both"),
        F.sum(F.when((F.col("s") == 1) & (F.col("r") == 0), 1).otherwise(0)).cast("bigint").alias("only_snapshot"),
        F.sum(F.when((F.col("s") == 0) & (F.col("r") == 1), 1).otherwise(0)).cast("bigint").alias("only_rebuild"),
    )
