"""Quality rules whose cutoffs keep a promise about good documents.

Fixed rules reject texts that are very short or mostly repetition. All others
get a score: the largest of their shares of symbols, repeated lines and repeated
words, each with a fixed weight. Labelled documents decide the cutoff of the
score, for each stratum of the corpus by itself. A cutoff may be used only if the
labels prove that it rejects no more than a given share of good documents:

* The exact binomial tail says how likely so few rejected good documents would
  be if the true share were above the limit.
* Cutoffs are tested from the loosest on, and testing stops at the first that
  fails. That order needs no correction of its own. As all shares go into one
  score, a stratum needs one such series only, which has the whole limit.
* The error is split evenly over all strata (Bonferroni), so the promise holds
  for all of them together with the stated confidence.

Among proven cutoffs, the one that best separates bad from good documents is
used. A stratum with too few labels to prove anything keeps all documents that
pass the fixed rules; with four strata and the default limits, about 145 good
documents are enough.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelex.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
#: Cutoffs are tested in steps of one fiftieth.
STEPS = 50


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.least(F.col(part) / F.col(whole), F.lit(1.0))).otherwise(0.0)


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus n_words, word_chars, n_symbols, n_lines,
    n_dup_lines and n_repeat_words of each text; a null text has no words.

    A word is a run without ASCII white space. Repeated words are those inside
    any run of three words that occurs twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.select(*keep, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"), lines.alias("_lines"))
    # All three-word runs in order; equal ones are neighbours.
    runs = F.transform("_words", lambda w, i: F.struct(w.alias("a"), F.get("_words", i + 1).alias("b"), F.get("_words", i + 2).alias("c"), i.alias("i")))
    sorted_ = split.withColumn("_runs", F.when(F.size("_words") >= 4, F.sort_array(F.slice(runs, 1, F.greatest(F.size("_words") - 2, F.lit(0))))))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))

    repeated = F.filter("_runs", lambda x, k: same(x, F.get("_runs", k + 1)) | same(x, F.get("_runs", k - 1)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return sorted_.select(
        *keep, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"))


#: Part and whole of each share, and its weight. Lists, verse and dialogue repeat
#: themselves, but prose has few symbols: 6 % of them weigh as much as 30 % repetition.
SHARES = [("n_symbols", "word_chars", 1.0), ("n_dup_lines", "n_lines", 0.2), ("n_repeat_words", "n_words", 0.2)]


def _score() -> Column:
    return F.greatest(*[_share(part, whole) * weight for part, whole, weight in SHARES])


def _step() -> Column:
    """The lowest step that a document's score isn't above."""
    return F.ceil(_score() * STEPS).cast("int")


def _log_factorial(n: Column) -> Column:
    """ln(n!), from Stirling's series at n + 9 and the factors in between."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - reduce(lambda a, b: a + b, (F.log(n + float(i)) for i in range(1, 9)))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), and 1 where k is above the mean.

    Terms are summed from k downwards. Below the mean they shrink fast: those
    further away than 40 standard deviations are less than rounding error.
    """
    log_top = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
               + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.sequence(F.lit(0), F.least(k, F.ceil(40 * F.sqrt(n * p)) + 100).cast("int"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    total = F.aggregate(terms, start, lambda a, i: F.struct(
        (a["sum"] + a["term"]).alias("sum"),
        (a["term"] * (k - i) / (n - k + i + 1.0) * ((1 - p) / p)).alias("term")))
    return F.when(k > n * p, 1.0).otherwise(F.least(F.exp(log_top) * total["sum"], F.lit(1.0)))


def proven_cutoffs(labelled: DataFrame, max_rejected: float, error: float) -> DataFrame:
    """(stratum, step): for each stratum, the best cutoff that is proven to reject
    few good documents, in steps; none where nothing is proven.

    ``labelled`` has stratum, good (boolean) and the measures. The cutoffs reject
    at most ``max_rejected`` of a stratum's good documents, for all strata at once
    with probability 1 - ``error`` or more.
    """
    counts = (labelled.groupBy("stratum", _step().alias("above"))
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    strata = max(1, counts.select("stratum").distinct().count())
    steps = F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("above")
    # Every stratum has every step, also those that no document is at.
    none = counts.select("stratum").distinct().select("stratum", steps, F.lit(0).alias("good"), F.lit(0).alias("bad"))
    grid = counts.unionByName(none).groupBy("stratum", "above").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    group = Window.partitionBy("stratum")
    looser = group.orderBy(F.desc("above"))
    tested = grid.select(
        "stratum", (F.col("above") - 1).alias("step"),
        F.sum("good").over(looser).alias("k"), F.sum("good").over(group).alias("n"),
        F.sum("bad").over(looser).alias("bad"), F.sum("bad").over(group).alias("all_bad")).where("step >= 0")
    proven = tested.withColumn("fails", (F.col("n") == 0) | (binomial_tail(F.col("k"), F.col("n"), max_rejected) > error / strata))
    gain = F.col("bad") / F.greatest("all_bad", F.lit(1)) - F.col("k") / F.col("n")
    return (proven.withColumn("stopped", F.max("fails").over(group.orderBy(F.desc("step")))).where(~F.col("stopped"))
            .withColumn("gain", gain).where("gain > 0")
            .groupBy("stratum").agg(F.max_by("step", F.struct("gain", "step")).alias("step")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 50,
          max_repeated: float = 0.5, max_rejected: float = 0.03, error: float = 0.05) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, stratum) with its measures,
    ``base_failed`` and ``kept``.

    ``labels`` has doc_id and quality (1: good). A document labelled more than
    once counts as good if any label says so. Labels that are null or name no
    document are left out, and so are documents that fail the fixed rules.
    The measures are written once and read by both the proof and the verdict.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "quality-measures")
    named = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    measures(named, "doc_id", "stratum").write.parquet(path)
    measured = spark.read.parquet(path).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    cutoffs = proven_cutoffs(measured.where(~F.col("base_failed")).join(good, "doc_id"), max_rejected, error)
    cutoffs = cutoffs.withColumnRenamed("stratum", "of")
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(_step() <= F.col("step"), F.lit(True))).alias("kept"),
                    "n_lines", _score().alias("score"), (F.col("step") / STEPS).alias("cutoff")))
