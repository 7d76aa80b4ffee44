"""Checks of the upsert feed against brute-force pandas versions."""

import pandas as pd

from pagelex import schemas
from pagelex.operators import feed as fd


def load(spark, odd):
    return spark.read.schema(schemas.UPSERTS).parquet(f"{odd}/posting_upserts.parquet")


def test_feed_quality_brute_force(spark, odd):
    df = load(spark, odd)
    got = fd.feed_quality(df).toPandas().set_index("batch_id").sort_index()
    pdf = df.toPandas()
    pdf["key"] = [repr((t, d, None if p is None else list(p), s))
                  for t, d, p, s in zip(pdf.term, pdf.doc_id, pdf.positions, pdf.sent_at)]
    first = pdf.groupby("key").batch_id.min()
    start = pd.Timestamp("2026-10-01") + pd.to_timedelta(pdf.batch_id - 1, unit="h")
    sent = pd.to_datetime(pdf.sent_at).dt.tz_localize(None) if pdf.sent_at.dt.tz is None else \
        pd.to_datetime(pdf.sent_at).dt.tz_convert("UTC").dt.tz_localize(None)
    pdf["late"] = sent < start
    pdf["null"] = pdf.term.isna() | pdf.doc_id.isna() | pdf.positions.isna()
    for b, g in pdf.groupby("batch_id"):
        row = got.loc[b]
        distinct = g.key.unique()
        assert row["rows"] == len(g)
        assert row["null_rows"] == int(g["null"].sum())
        assert row["repeats"] == len(g) - len(distinct)
        assert row["replays"] == sum(1 for k in distinct if first[k] < b)
        assert row["late"] == int(g["late"].sum())


def test_heavy_terms_bounds(spark, odd):
    df = load(spark, odd)
    got = fd.heavy_terms(df).toPandas().set_index("term")["estimate"]
    terms = df.where("term is not null").toPandas().term.map(lambda t: t.lower())
    truth = terms.value_counts()
    n = len(terms)
    for t, c in truth.items():
        if c > 0.01 * n:
            assert t in got.index
    for t, e in got.items():
        assert abs(e - truth[t]) <= 0.001 * n and truth[t] >= 0.005 * n
    assert len(got) <= 100


def test_distinct_terms_within_five_percent(spark, odd):
    df = load(spark, odd)
    got = fd.distinct_terms_per_day(df).toPandas().set_index("day")["distinct_terms"]
    pdf = df.where("term is not null").toPandas()
    pdf["day"] = (pd.Timestamp("2026-10-01") + pd.to_timedelta(pdf.batch_id - 1, unit="h")).dt.date
    truth = pdf.assign(t=pdf.term.map(lambda t: t.lower())).groupby("day").t.nunique()
    for day, exact in truth.items():
        assert abs(got[day] - exact) <= 0.05 * exact
