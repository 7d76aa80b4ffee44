"""Reading MediaWiki XML dumps, plain or bzip2-compressed.

A dump is read with Spark's text source, cutting records at the literal
``</page>``. The text source splits large files across tasks (bzip2 too,
being a splittable codec) and hands a record that crosses a split boundary
to exactly one task, so no page is lost or read twice. Each record is cut
at ``<page>``, the closing tag is put back, and the element is parsed with
``from_xml`` against an explicit schema.

``</page>`` inside page text is always escaped (``&lt;/page&gt;``) in a
dump, so it never ends a record. CDATA sections are not used by dumps; a
file that uses them should be read with Spark's ``xml`` source instead.

An element is *corrupt* when it is not well-formed XML (including an
element cut off at the end of a file) or when its id is not a decimal
integer (empty counts). Corrupt elements are kept aside with a reason, so a
job never fails on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex import schemas

PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"
ROOT_CLOSE = "</mediawiki>"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Keep spaces and newlines around text: they are part of the article.
    "ignoreSurroundingSpaces": "false",
}

PARSE_DDL = schemas.RAW_PAGE_DDL + ", _corrupt_record STRING"


def read_dump_elements(spark: SparkSession, path: str) -> DataFrame:
    """(dump_file, xml, complete): one row per ``<page>`` element of the
    dump file(s) at ``path`` (a file, folder or glob; ``.bz2`` is read
    directly, in parallel splits).

    ``complete`` is false for an element that was not closed by
    ``</page>`` (the cut-off end of a file); such an element is corrupt.
    """
    chunks = (spark.read.option("lineSep", PAGE_CLOSE).text(path)
              .select(F.col("_metadata.file_path").alias("dump_file"), F.col("value").alias("chunk")))
    return elements_from_chunks(chunks)


def elements_from_chunks(chunks: DataFrame) -> DataFrame:
    """Cut records ending before ``</page>`` (columns dump_file, chunk) into
    page elements. Only the last element of a record was closed by the
    delimiter, and not when it holds the root's end tag (the file's tail,
    where a cut-off element sits); such an element ends before that tag."""
    # The split array gets its own projection: expressions next to a
    # generator are evaluated once per generated row.
    split = chunks.select("dump_file", F.split("chunk", PAGE_OPEN).alias("parts"))
    split = split.select("dump_file", "parts", F.size("parts").alias("n_parts"))
    parts = (split.select("dump_file", "n_parts", F.posexplode("parts").alias("k", "piece"))
             .where(F.col("k") > 0))
    complete = (F.col("k") == F.col("n_parts") - 1) & (F.instr("piece", ROOT_CLOSE) == 0)
    xml = F.when(complete, F.concat(F.lit(PAGE_OPEN), "piece", F.lit(PAGE_CLOSE))) \
           .otherwise(F.concat(F.lit(PAGE_OPEN), F.substring_index("piece", ROOT_CLOSE, 1)))
    return parts.select("dump_file", xml.alias("xml"), complete.alias("complete"))


def parse_pages(elements: DataFrame, xml_col: str = "xml", complete_col: str | None = None) -> DataFrame:
    """Parse page elements; keeps the input columns and adds

    ``id, ns, title, redirect, redirect_title, revision, _corrupt_record,
    reason`` where ``reason`` is null for a sound element, ``'malformed'``
    or ``'bad_id'`` otherwise. For a corrupt element ``_corrupt_record``
    holds its text and the parsed fields are null.
    """
    parsed = F.from_xml(F.col(xml_col), PARSE_DDL, XML_OPTIONS)
    cols = [c for c in elements.columns]
    df = elements.select(*cols, F.inline(F.array(parsed)))
    malformed = F.col("_corrupt_record").isNotNull()
    if complete_col is not None:
        malformed = malformed | ~F.col(complete_col)
    id_ok = F.col("id").isNotNull() & F.col("id").rlike("^[0-9]+$") & F.col("id").try_cast("bigint").isNotNull()
    reason = F.when(malformed, F.lit("malformed")).when(~id_ok, F.lit("bad_id"))
    sound = reason.isNull()
    revision = F.transform(
        "revision",
        lambda r: F.struct(r["id"].try_cast("bigint").alias("id"),
                           F.nullif(r["text"], F.lit("")).alias("text")))
    return df.select(
        *cols,
        F.when(sound, F.col("id").cast("bigint")).alias("id"),
        F.when(sound, F.col("ns").try_cast("int")).alias("ns"),
        F.when(sound, F.col("title")).alias("title"),
        F.when(sound, F.col("redirect").isNotNull()).alias("redirect"),
        F.when(sound, F.col("redirect._title")).alias("redirect_title"),
        F.when(sound, revision).alias("revision"),
        F.when(~sound, F.col(xml_col)).alias("_corrupt_record"),
        reason.alias("reason"),
    )


def scan_xml_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per page element of the dump at ``path``:
    ``id, ns, title, revision, _corrupt_record`` (see ``schemas.PAGES``)."""
    pages = parse_pages(read_dump_elements(spark, path), complete_col="complete")
    return pages.select("id", "ns", "title", "revision", "_corrupt_record")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Parsed elements of the dump at ``path`` with all derived columns."""
    return parse_pages(read_dump_elements(spark, path), complete_col="complete")
