"""From parsed dump pages to stored articles, and checks on a dump.

Input is the output of ``sources.dump.parse_pages``: any DataFrame of page
elements with the parsed columns (``id, ns, title, redirect,
redirect_title, revision, _corrupt_record, reason``) and the element's
``xml`` text. Extra key columns (a dump file, an ordinal) pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.functions.diff import word_changes
from pagelex.operators import tokens as tk
from pagelex.session import ship_package

MAIN_NAMESPACE = 0


def sound(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("reason").isNull())


def corrupt(pages: DataFrame) -> DataFrame:
    """Corrupt elements with their reason and text."""
    return pages.where(F.col("reason").isNotNull())


def last_revision_text(revision: str = "revision"):
    """Text of the last revision in document order; '' when it is empty,
    deleted or absent (never null)."""
    return F.coalesce(F.try_element_at(F.col(revision), F.lit(-1))["text"], F.lit(""))


def filter_namespace(pages: DataFrame, ns: int = MAIN_NAMESPACE) -> DataFrame:
    """Sound elements of namespace ``ns`` (redirects stay, repeats stay)."""
    return sound(pages).where(F.col("ns") == ns)


def project_articles(pages: DataFrame) -> DataFrame:
    """(doc_id, title, raw_text) of every sound main-namespace element."""
    return filter_namespace(pages).select(
        F.col("id").alias("doc_id"), "title", last_revision_text().alias("raw_text"))


def element_digest(xml_col: str = "xml"):
    return F.sha2(F.col(xml_col), 256)


def conflicting_ids(pages: DataFrame, xml_col: str = "xml") -> DataFrame:
    """(id, copies, versions, newest_revision) for page ids that occur in
    sound elements with different xml. Grouping ships a digest of each
    element, not its text."""
    newest = F.array_max(F.transform("revision", lambda r: r["id"]))
    per = (sound(pages)
           .groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("copies"),
                              F.count_distinct(element_digest(xml_col)).cast("int").alias("versions"),
                              F.max(newest).alias("newest_revision")))
    return per.where(F.col("versions") >= 2)


def slim_pages(pages: DataFrame, xml_col: str = "xml", keep=("dump_file",)) -> DataFrame:
    """What extraction needs of each parsed element: its reason, id, ns,
    title, last revision text and a digest of its xml; the xml itself only
    for corrupt elements (to quarantine them)."""
    extra = [c for c in keep if c in pages.columns]
    return pages.select(
        *extra, "reason", "id", "ns", "title", "redirect",
        last_revision_text().alias("raw_text"), element_digest(xml_col).alias("digest"),
        F.when(F.col("reason").isNotNull(), F.col(xml_col)).alias(xml_col))


def unique_articles(pages: DataFrame, xml_col: str = "xml") -> tuple[DataFrame, DataFrame]:
    """(articles, rejected) from parsed elements.

    ``articles``: one row per page id of a sound main-namespace element,
    exact copies counted once: (doc_id, title, raw_text). A page id whose
    sound elements differ is rejected: ``rejected`` has (doc_id, copies,
    versions, reason='conflict'). The grouping by page id is the job's one
    shuffle of text; its output is partitioned by doc_id, which the view
    index then reuses.
    """
    if "digest" not in pages.columns:
        pages = slim_pages(pages, xml_col)
    s = sound(pages).select(F.col("id").alias("doc_id"), "ns", "title", "raw_text", "digest")
    grouped = s.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("digest").alias("d_min"), F.max("digest").alias("d_max"),
        F.max(F.col("ns") == MAIN_NAMESPACE).alias("has_main"),
        F.min(F.col("ns") == MAIN_NAMESPACE).alias("all_main"),
        # Title and text travel as one struct: both the documents and their
        # view index then read the same aggregate, so its shuffle of the
        # text is planned once and reused.
        F.any_value(F.struct("title", "raw_text")).alias("article"))
    conflict = F.col("d_min") != F.col("d_max")
    articles = (grouped.where(~conflict & F.col("all_main"))
                .select("doc_id", "article.title", "article.raw_text"))
    rejected = (grouped.where(conflict & F.col("has_main"))
                .select("doc_id", "copies", F.lit("conflict").alias("reason")))
    return articles, rejected


def documents_from_articles(articles: DataFrame) -> DataFrame:
    """(doc_id, title, text, view_index): cleaned text with its view index.

    ``articles`` should be partitioned by doc_id (``unique_articles`` is).
    """
    cleaned = articles.select("doc_id", "title", tx.clean_markup("raw_text").alias("text"))
    return tk.with_view_index(cleaned).select("doc_id", "title", "text", "view_index")


def extract_documents(pages: DataFrame, xml_col: str = "xml") -> tuple[DataFrame, DataFrame]:
    """(documents, rejected) for parsed dump pages; see ``unique_articles``."""
    articles, rejected = unique_articles(pages, xml_col)
    return documents_from_articles(articles), rejected


def validation_report(pages: DataFrame, file_col: str = "dump_file", xml_col: str = "xml",
                      order_col: str | None = None) -> DataFrame:
    """Per dump file: elements, corrupt, ns0, other_ns, redirects,
    empty_text, multi_revision, exact_repeats and conflicting_ids.

    ``exact_repeats`` counts elements whose xml equals an earlier element.
    With ``order_col`` (an ordinal unique across files) "earlier" spans all
    files: per (file, digest) the count and smallest ordinal, per digest the
    smallest overall; a file's repeats are its elements minus the digests
    first seen in it. Without it, repeats are counted within each file.
    Only aggregations are used, so a much-copied element costs one row per
    task before the shuffle.
    """
    digest = element_digest(xml_col)
    is_sound = F.col("reason").isNull()
    main = is_sound & (F.col("ns") == MAIN_NAMESPACE)
    empty = F.try_element_at(F.col("revision"), F.lit(-1))["text"].isNull()
    per_file = pages.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(~is_sound).alias("corrupt"),
        F.count_if(main).alias("ns0"),
        F.count_if(is_sound & (F.col("ns") != MAIN_NAMESPACE)).alias("other_ns"),
        F.count_if(main & F.col("redirect")).alias("redirects"),
        F.count_if(main & empty).alias("empty_text"),
        F.count_if(is_sound & (F.size("revision") > 1)).alias("multi_revision"),
        (F.count(F.lit(1)) - F.count_distinct(digest)).alias("exact_repeats"),
    )
    conflicts = (pages.where(is_sound).groupBy(file_col, "id")
                 .agg(F.count_distinct(digest).alias("v"))
                 .where(F.col("v") >= 2)
                 .groupBy(file_col).agg(F.count(F.lit(1)).alias("conflicting_ids")))
    out = per_file.join(conflicts, file_col, "left").fillna(0, ["conflicting_ids"])
    if order_col is not None:
        per_digest = pages.groupBy(file_col, digest.alias("digest")).agg(
            F.count(F.lit(1)).alias("c"), F.min(order_col).alias("first_here"))
        first_any = per_digest.groupBy("digest").agg(F.min("first_here").alias("first_any"))
        repeats = (per_digest.join(first_any, "digest")
                   .groupBy(file_col).agg(
                       (F.sum("c") - F.count_if(F.col("first_here") == F.col("first_any")))
                       .alias("global_repeats")))
        out = (out.join(repeats, file_col, "left")
               .withColumn("exact_repeats", F.col("global_repeats")).drop("global_repeats"))
    return out.select(file_col, *[F.col(c).cast("bigint").alias(c) for c in (
        "elements", "corrupt", "ns0", "other_ns", "redirects", "empty_text",
        "multi_revision", "exact_repeats", "conflicting_ids")])


def normalize_title(title):
    """Title as links name it: '_' read as ' ', first character uppercase."""
    t = F.replace(title, F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 2147483647))


def redirect_targets(pages: DataFrame, articles: DataFrame) -> DataFrame:
    """(doc_id, title, target, target_id) for each article that is a redirect.

    ``articles`` are the extracted (doc_id, title) rows; only their
    redirect pages are looked up. Titles compare after normalising both
    sides; should two articles share a normalised title, the smallest
    doc_id is taken.
    """
    redirect_of = (sound(pages).where(F.col("redirect"))
                   .select(F.col("id").alias("doc_id"), "redirect_title").dropDuplicates(["doc_id"]))
    redirects = (articles.select("doc_id", "title").join(redirect_of, "doc_id")
                 .select("doc_id", "title", normalize_title(F.col("redirect_title")).alias("target")))
    by_title = (articles.select(normalize_title(F.col("title")).alias("target"), "doc_id")
                .groupBy("target").agg(F.min("doc_id").alias("target_id")))
    return redirects.join(by_title, "target", "left").select("doc_id", "title", "target", "target_id")


def resolve_redirects(targets: DataFrame) -> DataFrame:
    """(doc_id, final_id, hops): follow each redirect chain to the first
    article that is not a redirect. A chain that reaches a missing target
    or runs into a cycle gives nulls.

    Every round doubles the steps taken: each open chain jumps as far as the
    redirect it has reached has itself come. As long as a chain can end, a
    round ends some; what is open when a round ends none runs in a cycle.
    The driver reads one count per round.
    """
    redirect = targets.select(F.col("doc_id").alias("at"), F.lit(True).alias("open"))
    state = (targets.select("doc_id", F.col("target_id").alias("at"), F.lit(1).cast("bigint").alias("hops"))
             .join(redirect, "at", "left").select("doc_id", "at", "hops", F.coalesce("open", F.lit(False)).alias("open")).checkpoint())
    open_chains, before = state.where("open").count(), None
    while open_chains and open_chains != before:
        further = state.select(F.col("doc_id").alias("at"), F.col("at").alias("next"), F.col("hops").alias("more"), F.col("open").alias("still"))
        jumped = (state.where("open").join(further, "at")
                  .select("doc_id", F.col("next").alias("at"), (F.col("hops") + F.col("more")).alias("hops"), F.col("still").alias("open")))
        state = state.where("not open").unionByName(jumped).checkpoint()
        open_chains, before = state.where("open").count(), open_chains
    final = ~F.col("open") & F.col("at").isNotNull()
    return state.select("doc_id", F.when(final, F.col("at")).alias("final_id"),
                        F.when(final, F.col("hops")).cast("int").alias("hops"))


CHANGES_SCHEMA = ("doc_id bigint, version int, kept int, removed int, added int, "
                  "changes array<struct<pos: int, removed: int, added: array<string>>>")


def revision_changes(pages: DataFrame, articles: DataFrame) -> DataFrame:
    """What each revision of an article changed against the one before it.

    ``articles`` has the doc_ids to look at, ``pages`` all parsed elements. Words
    are runs without spaces, tabs and line feeds in the raw wikitext; missing and
    deleted texts have none. One row per revision from the second on: ``version``
    counts from 1, ``kept`` words stay, and ``changes`` lists at which old word
    how many go and which come in their place. Each pair of revisions is a row of
    its own, so a long history spreads over tasks.
    """
    ship_package(pages.sparkSession)
    history = (sound(pages).select(F.col("id").alias("doc_id"), "revision").join(articles.select("doc_id"), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]).select("doc_id", F.transform("revision", lambda r: F.coalesce(r["text"], F.lit(""))).alias("texts")))
    steps = F.when(F.size("texts") > 1, F.sequence(F.lit(2), F.size("texts"))).otherwise(F.array().cast("array<int>"))
    pairs = history.select("doc_id", F.inline(F.transform(steps, lambda v: F.struct(
        v.alias("version"), F.get("texts", v - 2).alias("old"), F.get("texts", v - 1).alias("new")))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                old, new = ([w for w in re.split(r"[ \t\n]+", row[side]) if w] for side in ("old", "new"))
                kept, changes = word_changes(old, new)
                rows.append({"doc_id": row["doc_id"], "version": row["version"], "kept": kept, "removed": len(old) - kept, "added": len(new) - kept,
                             "changes": [{"pos": p, "removed": r, "added": a} for p, r, a in changes]})
            change = pa.struct([("pos", pa.int32()), ("removed", pa.int32()), ("added", pa.list_(pa.string()))])
            kinds = [("doc_id", pa.int64())] + [(c, pa.int32()) for c in ("version", "kept", "removed", "added")] + [("changes", pa.list_(change))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return pairs.mapInArrow(compare, CHANGES_SCHEMA)
