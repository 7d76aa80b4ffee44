"""Reading XML dumps, plain and bzip2, and extracting articles."""

import bz2
import os

from pyspark.sql import functions as F

from pagelex.operators import pages as pg
from pagelex.plans import jobs
from pagelex.sources import dump

# A made-up dump covering the fields the reader uses.
DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" xml:lang="de">
<siteinfo><sitename>Test</sitename></siteinfo>
<page><title>Haus</title><ns>0</ns><id>1</id><revision><id>101</id><contributor><id>9</id></contributor><text bytes="21" xml:space="preserve">  Das [[Haus]] &amp; mehr</text></revision></page>
<page><title>Diskussion:Haus</title><ns>1</ns><id>2</id><revision><id>102</id><text xml:space="preserve">x</text></revision></page>
<page><title>Heim</title><ns>0</ns><id>3</id><redirect title="Haus" /><revision><id>103</id><text xml:space="preserve">#WEITERLEITUNG [[Haus]]</text></revision></page>
<page><title>007</title><ns>0</ns><id>4</id><revision><id>104</id><text bytes="0" xml:space="preserve" /></revision></page>
<page><title>Bad</title><ns>0</ns><id>abc</id><revision><id>105</id><text>plain</text></revision></page>
<page><title>Two</title><ns>0</ns><id>6</id><revision><id>106</id><text>old &lt;/page&gt; old</text></revision><revision><id>107</id><text>new</text></revision></page>
<page><title>Cut</title><ns>0</ns><id>8</id><revision><id>108</id><text>trunc
</mediawiki>
"""


def write_dump(folder, compress=False):
    os.makedirs(folder, exist_ok=True)
    if compress:
        path = os.path.join(folder, "dump.xml.bz2")
        with bz2.open(path, "wt", encoding="utf-8") as f:
            f.write(DUMP * 30)
    else:
        path = os.path.join(folder, "dump.xml")
        with open(path, "w", encoding="utf-8") as f:
            f.write(DUMP)
    return path


def test_scan_fixture(spark, scratch):
    path = write_dump(scratch)
    pages = dump.read_dump(spark, path)
    rows = {r["id"]: r for r in pages.where("reason is null").collect()}
    assert set(rows) == {1, 2, 3, 4, 6}
    assert rows[1]["revision"][-1]["text"] == "  Das [[Haus]] & mehr"
    assert rows[1]["revision"][-1]["id"] == 101
    assert rows[4]["revision"][-1]["text"] is None and rows[4]["title"] == "007"
    assert [r["id"] for r in rows[6]["revision"]] == [106, 107]
    assert rows[3]["redirect"] and not rows[1]["redirect"]
    reasons = sorted(r["reason"] for r in pages.where("reason is not null").collect())
    assert reasons == ["bad_id", "malformed"]
    arts = {r["doc_id"]: (r["title"], r["raw_text"]) for r in pg.project_articles(pages).collect()}
    assert arts == {1: ("Haus", "  Das [[Haus]] & mehr"), 3: ("Heim", "#WEITERLEITUNG [[Haus]]"),
                    4: ("007", ""), 6: ("Two", "new")}


def varied_dump(pages=400):
    """A made-up dump of many pages with varied words, large enough for
    several bzip2 blocks."""
    import random
    rng = random.Random(7)
    syll = ["ka", "lo", "mü", "ße", "tri", "an", "gel", "bor", "wen", "ich", "schu", "pf"]
    parts = ['<mediawiki xml:lang="de">\n']
    for i in range(pages):
        words = " ".join("".join(rng.choice(syll) for _ in range(rng.randint(1, 4))) for _ in range(400))
        parts.append(f"  <page>\n    <title>P{i}</title>\n    <ns>0</ns>\n    <id>{i + 1}</id>\n"
                     f"    <revision>\n      <id>{1000 + i}</id>\n      <text>{words}</text>\n"
                     f"    </revision>\n  </page>\n")
    parts.append("</mediawiki>\n")
    return "".join(parts)


def test_bzip2_splits_give_same_pages(spark, scratch):
    text = varied_dump()
    plain_dir, bz_dir = os.path.join(scratch, "plain"), os.path.join(scratch, "bz")
    os.makedirs(plain_dir)
    os.makedirs(bz_dir)
    with open(os.path.join(plain_dir, "dump.xml"), "w", encoding="utf-8") as f:
        f.write(text)
    with bz2.open(os.path.join(bz_dir, "dump.xml.bz2"), "wt", encoding="utf-8", compresslevel=1) as f:
        f.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        assert dump.read_dump_elements(spark, bz_dir).rdd.getNumPartitions() > 1
        assert dump.read_dump_elements(spark, plain_dir).rdd.getNumPartitions() > 1
        a = dump.scan_xml_pages(spark, plain_dir)
        b = dump.scan_xml_pages(spark, bz_dir)
        assert a.count() == b.count() == 400
        assert a.where("_corrupt_record is not null").count() == 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_extract_rejects_conflicts_and_reruns(spark, scratch):
    path = write_dump(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "docs")
    docs = jobs.extract_job(spark, path, out, os.path.join(scratch, "q"), os.path.join(scratch, "r"))
    got = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got == {1: "Das Haus & mehr", 3: "WEITERLEITUNG Haus", 4: "", 6: "new"}
    again = jobs.extract_job(spark, path, out)
    assert again.count() == 4
    q = spark.read.parquet(os.path.join(scratch, "q"))
    assert sorted(r["reason"] for r in q.collect()) == ["bad_id", "malformed"]


def test_conflicting_copy_is_rejected(spark, scratch):
    # A second, different copy of page 1 later in the file.
    other = DUMP.replace("</siteinfo>", "</siteinfo>\n<page><title>Haus</title><ns>0</ns><id>1</id>"
                         "<revision><id>999</id><text>anders</text></revision></page>")
    folder = os.path.join(scratch, "c")
    os.makedirs(folder)
    with open(os.path.join(folder, "d.xml"), "w", encoding="utf-8") as f:
        f.write(other + other)
    pages = dump.read_dump(spark, folder)
    docs, rejected = pg.extract_documents(pages)
    assert 1 not in [r["doc_id"] for r in docs.collect()]
    assert [r["doc_id"] for r in rejected.collect()] == [1]
    assert pg.conflicting_ids(pages).select("id", "versions").collect()[0]["versions"] == 2
    report = pg.validation_report(pages).first()
    assert report["elements"] == 16 and report["corrupt"] == 4
    # The file holds everything twice, the element that was cut off included.
    assert report["exact_repeats"] == 8 and report["conflicting_ids"] == 1
    assert not any("mediawiki" in r.xml for r in pg.corrupt(pages).collect())
    assert F is not None


def brute_report(pdf):
    import re
    import xml.etree.ElementTree as ET
    out = {}
    seen = set()
    ids = {}
    for seq, f, x in sorted(zip(pdf.seq, pdf.dump_file, pdf.xml)):
        r = out.setdefault(f, dict(elements=0, corrupt=0, ns0=0, other_ns=0, redirects=0, empty_text=0,
                                   multi_revision=0, exact_repeats=0, conflicting_ids=0))
        r["elements"] += 1
        r["exact_repeats"] += x in seen
        seen.add(x)
        try:
            e = ET.fromstring(x)
        except ET.ParseError:
            r["corrupt"] += 1
            continue
        pid = e.findtext("id")
        if pid is None or not re.fullmatch(r"[0-9]+", pid):
            r["corrupt"] += 1
            continue
        ids.setdefault((f, int(pid)), set()).add(x)
        revs = e.findall("revision")
        r["multi_revision"] += len(revs) > 1
        if e.findtext("ns") == "0":
            r["ns0"] += 1
            r["redirects"] += e.find("redirect") is not None
            last = revs[-1].findtext("text") if revs else None
            r["empty_text"] += not last
        else:
            r["other_ns"] += 1
    for (f, _), xs in ids.items():
        out[f]["conflicting_ids"] += len(xs) > 1
    return out


def test_validation_report_brute_force(spark, odd, data_dir):
    from pagelex.plans import dump as dump_plans
    for folder in (odd, f"{data_dir}/sf0.01"):
        pdf = spark.read.parquet(f"{folder}/dump_pages.parquet").toPandas()
        want = brute_report(pdf)
        got = {r["dump_file"]: {k: r[k] for k in want[r["dump_file"]]}
               for r in dump_plans.dump_validation_report(spark, folder).collect()}
        assert got == want


def test_quarantine_and_conflicts_brute_force(spark, odd, data_dir):
    import re
    import xml.etree.ElementTree as ET
    from pagelex.operators import pages as pages_ops
    for folder in (odd, f"{data_dir}/sf0.1"):
        pdf = spark.read.parquet(f"{folder}/dump_pages.parquet").toPandas()
        reasons, versions = {}, {}
        for seq, x in zip(pdf.seq, pdf.xml):
            try:
                e = ET.fromstring(x)
            except ET.ParseError:
                reasons[seq] = "malformed"
                continue
            pid = e.findtext("id")
            if pid is None or not re.fullmatch(r"[0-9]+", pid):
                reasons[seq] = "bad_id"
                continue
            revs = [int(r.findtext("id")) for r in e.findall("revision")]
            versions.setdefault(int(pid), []).append((x, max(revs)))
        parsed = dump.parse_pages(spark.read.parquet(f"{folder}/dump_pages.parquet"))
        got = {r["seq"]: r["reason"] for r in pages_ops.corrupt(parsed).collect()}
        assert got == reasons
        want = {i: (len(v), len({x for x, _ in v}), max(m for _, m in v))
                for i, v in versions.items() if len({x for x, _ in v}) > 1}
        conflicts = {r["id"]: (r["copies"], r["versions"], r["newest_revision"])
                     for r in pages_ops.conflicting_ids(parsed).collect()}
        assert conflicts == want


def test_redirects_brute_force(spark, odd, data_dir):
    import re
    import xml.etree.ElementTree as ET
    from pagelex.plans import dump as dump_plans

    def norm(t):
        t = t.replace("_", " ")
        return t[:1].upper() + t[1:]

    for folder in (odd, f"{data_dir}/sf0.1"):
        pdf = spark.read.parquet(f"{folder}/dump_pages.parquet").toPandas()
        by_id = {}
        for x in pdf.xml:
            try:
                e = ET.fromstring(x)
            except ET.ParseError:
                continue
            pid = e.findtext("id")
            if pid is None or not re.fullmatch(r"[0-9]+", pid):
                continue
            by_id.setdefault(int(pid), set()).add((x, e.findtext("ns"), e.findtext("title"),
                                                  e.find("redirect").get("title") if e.find("redirect") is not None else None))
        articles = {i: next(iter(v)) for i, v in by_id.items()
                    if len({x for x, *_ in v}) == 1 and next(iter(v))[1] == "0"}
        title_to_id = {}
        for i, (_, _, title, _) in sorted(articles.items()):
            title_to_id.setdefault(norm(title), i)
        want = {i: (t, norm(r), title_to_id.get(norm(r))) for i, (_, _, t, r) in articles.items() if r is not None}
        got = {r["doc_id"]: (r["title"], r["target"], r["target_id"])
               for r in dump_plans.redirect_targets(spark, folder).collect()}
        assert got == want
        step = {i: v[2] for i, v in want.items()}
        resolved = {}
        for start in step:
            seen, cur, hops = {start}, step[start], 1
            while True:
                if cur is None or cur in seen:
                    resolved[start] = (None, None)
                    break
                if cur not in step:
                    resolved[start] = (cur, hops)
                    break
                seen.add(cur)
                cur, hops = step[cur], hops + 1
        got = {r["doc_id"]: (r["final_id"], r["hops"]) for r in dump_plans.redirect_resolution(spark, folder).collect()}
        assert got == resolved


def test_long_redirect_chains_and_cycles(spark):
    """A chain of 50, a cycle, a path into it and a dead end, made up for the test."""
    rows = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (99, 100), (200, None), (201, 200), (300, 300)]
    got = {r.doc_id: (r.final_id, r.hops) for r in pg.resolve_redirects(spark.createDataFrame(rows, "doc_id bigint, target_id bigint")).collect()}
    assert got == {i: (50, 50 - i) for i in range(50)} | dict.fromkeys((100, 101, 102, 99, 200, 201, 300), (None, None))
    assert pg.resolve_redirects(spark.createDataFrame([], "doc_id bigint, target_id bigint")).count() == 0
