"""Per-document token tables: display tokens, index keys and the view index.

Documents are hash-partitioned by ``doc_id`` once (``by_document``); every
per-document step after that (exploding tokens, the running offsets of the
view index, gathering postings or n-grams per document) is then satisfied
by that partitioning and adds no further shuffle. Shuffling the text costs
less than shuffling the postings or tokens made from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelex.functions import text as tx


def by_document(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition documents by ``doc_id`` so per-document work is local."""
    if partitions:
        return docs.repartition(partitions, "doc_id")
    return docs.repartition("doc_id")


def display_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, pos, token): every token with its 0-based ordinal, case kept.

    Null or empty text gives no rows.
    """
    return (docs.select("doc_id", F.posexplode(tx.tokens(text_col)).alias("pos", "token"))
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "token"))


def index_keys(docs: DataFrame, stop_words=(), text_col: str = "text") -> DataFrame:
    """(doc_id, pos, term) of every token whose term is not a stop word.

    Positions are counted before stop words are dropped, so they mean the
    same in the view index, the postings and the n-grams.
    """
    keys = display_tokens(docs, text_col).select("doc_id", "pos", tx.term("token").alias("term"))
    stop = sorted({w.lower() for w in stop_words})
    if stop:
        keys = keys.where(~F.col("term").isin(stop))
    return keys


def view_index(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, view_index): each token's (pos, char_start, char_end), see
    ``with_view_index``."""
    return with_view_index(docs.select("doc_id", text_col), text_col).select("doc_id", "view_index")


def with_view_index(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``view_index`` column: each token's (pos, char_start, char_end).

    Offsets are 0-based, end-exclusive code point offsets into the text, so
    ``substring(text, char_start + 1, char_end - char_start)`` is the token.
    The text is cut into alternating token/separator pieces, and a running
    sum of piece lengths gives the offsets, all within the row of a text.
    Texts without tokens (null or empty ones included) get ``[]``.
    """
    @F.pandas_udf("array<int>")
    def running_sums(lengths: pd.Series) -> pd.Series:
        return lengths.map(lambda x: np.cumsum(x, dtype=np.int32))

    cut = docs.withColumn("_pieces", tx.pieces(text_col))
    # The first piece may be a separator; then tokens have odd places.
    off = F.when(F.size("_pieces") > 0, F.when(tx.is_token_piece(F.get("_pieces", F.lit(0))), 0).otherwise(1)).otherwise(0)
    cut = cut.select(*docs.columns, off.alias("_off"), F.transform("_pieces", lambda p: F.length(p)).alias("_lengths"))
    ends = cut.withColumn("_ends", running_sums("_lengths"))
    count = F.floor((F.size("_ends") - F.col("_off") + 1) / 2).cast("int")

    def entry(pos: Column) -> Column:
        place = pos * 2 + F.col("_off")
        end = F.get("_ends", place)
        return F.struct(pos.alias("pos"), (end - F.get("_lengths", place)).alias("char_start"), end.alias("char_end"))

    positions = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return ends.select(*docs.columns, F.transform(positions, entry).alias("view_index"))


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: length in code points, tokens, distinct terms and the
    length of the longest token; null text counts as empty. No shuffle."""
    toks = tx.tokens(text_col)
    return docs.select(
        "doc_id",
        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("chars"),
        F.size(toks).cast("int").alias("tokens"),
        F.size(F.array_distinct(F.transform(toks, lambda t: F.lower(t)))).cast("int").alias("distinct_terms"),
        F.coalesce(F.array_max(F.transform(toks, lambda t: F.length(t))), F.lit(0)).cast("int").alias("longest_token"),
    )


def token_count_quantiles(docs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                          text_col: str = "text") -> DataFrame:
    """Approximate quantiles of the token count per document.

    ``percentile_approx`` keeps a mergeable summary per partition, so this
    is one pass without a shuffle of the counts; its rank error is at most
    ``1 / accuracy`` of the number of documents.
    """
    qs = list(quantiles)
    agg = docs.select(F.size(tx.tokens(text_col)).alias("n")).agg(
        F.percentile_approx("n", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "tokens")).select(
        F.try_element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("tokens").cast("bigint").alias("tokens"))


# Markers of wiki markup that cleaning should have removed.
MARKUP_MARKERS = ("{{", "}}", "[[", "]]", "<ref", "'''", "&nbsp;", "&amp;", "{|", "|}")


def markup_residue(docs: DataFrame, markers=MARKUP_MARKERS, text_col: str = "text") -> DataFrame:
    """Documents whose text still holds wiki markup.

    ``kinds`` lists the markers found (code point order); ``count`` adds up
    each marker's non-overlapping occurrences.
    """
    t = F.col(text_col)
    ordered = sorted(set(markers))
    counts = [((F.length(t) - F.length(F.replace(t, F.lit(m), F.lit("")))) / len(m)).cast("bigint")
              for m in ordered]
    kinds = F.filter(F.array(*[F.when(F.instr(t, m) > 0, F.lit(m)) for m in ordered]),
                     lambda k: k.isNotNull())
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return (docs.where(t.isNotNull() & (F.length(t) > 0))
            .select("doc_id", kinds.alias("kinds"), total.alias("count"))
            .where(F.size("kinds") > 0))
