"""Schemas of the tables the jobs read and write.

Every reader passes one of these schemas, so no job infers a schema from
data: in a dump, one bad id would otherwise turn ``id`` into a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Parsed ``<page>`` element. Ids are read as strings and validated
# afterwards, so an empty or non-numeric id is told apart from a missing one.
RAW_PAGE_DDL = (
    "id STRING, ns STRING, title STRING, redirect STRUCT<_title: STRING>, "
    "revision ARRAY<STRUCT<id: STRING, text: STRING>>"
)

# One page of a dump as the scan returns it.
PAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("revision", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("raw_text", T.StringType()),
])

VIEW_ENTRY = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("char_start", T.IntegerType()),
    T.StructField("char_end", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("view_index", T.ArrayType(VIEW_ENTRY)),
])

# Stored articles as the index and n-gram jobs read them.
STORED_ARTICLES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])

POSTING = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])

INDEX = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_list", T.ArrayType(POSTING)),
])

HASH_ENTRY = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("occurs", T.ArrayType(T.IntegerType())),
])

NGRAMS = T.StructType([
    T.StructField("n", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("hashes", T.ArrayType(HASH_ENTRY)),
])

UPSERTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("sent_at", T.TimestampType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("words", T.ArrayType(T.StringType())),
])

SUSPECT_TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
