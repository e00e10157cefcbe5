"""Quality rules over whole texts: fixed limits, and robust outliers.

The base rules reject texts that are too short or repeat themselves.  The rest
is judged against documents of the same language and source: three transformed
statistics form a vector, and the minimum covariance determinant (MCD) method
estimates centre and covariance from the half of each group that lies closest
together.  Junk cannot shift these estimates while it is a minority.  Texts
whose Mahalanobis distance exceeds the cut-off are rejected.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.scratch import Scratch

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("x", "y", "z")
# Least standard deviation of each statistic.  Most texts hold no symbols and
# repeat no line, so the estimates alone would call any text that does an outlier.
LEAST_DEVIATION = (0.08, 0.05, 0.15)
# Distances squared follow a chi-squared law with 3 degrees of freedom: 1 in 100,000 is beyond this.
CUT_OFF = 25.9
# The covariance of the closer half of normal data is this many times too small.
HALF_SAMPLE_FACTOR = 2.457


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in windows of three words that occur more than once.

    Each window has its hash and its position.  Sorted, equal windows are neighbours.
    """
    n = F.size(words)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.cast("long").alias("place")))

    def repeats(s: Column) -> Column:
        twice = F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["hash"] == x["hash"], F.lit(False))
                         | F.coalesce(F.get(s, j + 1)["hash"] == x["hash"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["place"]))

    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate(
        _let(F.sort_array(windows(words)), repeats), start,
        lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(3), p - a["last"])).alias("total")),
        lambda a: a["total"])
    return F.when(n > 3, covered).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, lines with a word, repeated lines and words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang"), F.lit("")).alias("lang"), F.coalesce(F.col("source"), F.lit("")).alias("source"),
        text.alias("text"), F.filter(F.split(text, SPACES + "+"), lambda x: x != "").alias("words"))
    return split.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).select("*", "lines.*").drop("lines")


def _transformed(stats: DataFrame) -> DataFrame:
    """The vector (x, y, z): log mean word length, roots of the symbols' and of the repeated lines' share."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.select(
        "*", F.log(chars / words).alias("x"), F.sqrt(F.col("n_symbols") / chars).alias("y"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)).alias("z"))


def _distance(estimate: str = "") -> Column:
    """Squared Mahalanobis distance of (x, y, z), by the cofactors of the covariance matrix."""
    a, b, c = (F.col(s) - F.col(f"m_{s}") for s in STATISTICS)
    xx, yy, zz = (F.col(f"c_{s}{s}") for s in STATISTICS)
    xy, xz, yz = F.col("c_xy"), F.col("c_xz"), F.col("c_yz")
    adjugate = (a * a * (yy * zz - yz * yz) + b * b * (xx * zz - xz * xz) + c * c * (xx * yy - xy * xy)
                + 2 * a * b * (xz * yz - xy * zz) + 2 * a * c * (xy * yz - xz * yy) + 2 * b * c * (xy * xz - xx * yz))
    return adjugate / F.col("determinant")


def _estimates(rows: DataFrame, keys: list[str], factor: float) -> DataFrame:
    """Means, covariances and determinant of (x, y, z) in each group."""
    pairs = [("x", "x"), ("y", "y"), ("z", "z"), ("x", "y"), ("x", "z"), ("y", "z")]
    found = rows.groupBy(*keys).agg(
        *(F.avg(s).alias(f"m_{s}") for s in STATISTICS),
        *(F.covar_pop(s, t).alias(f"c_{s}{t}") for s, t in pairs))
    least = dict(zip(STATISTICS, LEAST_DEVIATION))
    found = found.withColumns({f"c_{s}{t}": F.col(f"c_{s}{t}") * factor + (least[s] ** 2 if s == t else 0.0)
                               for s, t in pairs})
    c = {s + t: F.col(f"c_{s}{t}") for s, t in pairs}
    return found.withColumn("determinant", c["xx"] * (c["yy"] * c["zz"] - c["yz"] * c["yz"])
                            - c["xy"] * (c["xy"] * c["zz"] - c["yz"] * c["xz"])
                            + c["xz"] * (c["xy"] * c["yz"] - c["yy"] * c["xz"]))


def robust_estimates(points: DataFrame, scratch: Scratch, steps: int = 4) -> DataFrame:
    """MCD estimates per (lang, source), by concentration steps.

    Each step keeps the half of a group that is closest under the last
    estimates and estimates anew, which never raises the determinant.  Two
    starts are carried along, all rows and the half around the median, and the
    one that ends with the lower determinant counts.
    """
    keys = ["lang", "source"]
    medians = points.groupBy(*keys).agg(*(F.percentile_approx(s, 0.5, 1000).alias(f"q_{s}") for s in STATISTICS))
    off = sum(F.abs(F.col(s) - F.col(f"q_{s}")) / d for s, d in zip(STATISTICS, LEAST_DEVIATION))
    central = points.join(medians, keys).withColumn("off", off)
    half = central.groupBy(*keys).agg(F.percentile_approx("off", 0.5, 1000).alias("most"))
    central = central.join(half, keys).where("off <= most")
    now = scratch.table(
        _estimates(points, keys, 1.0).withColumn("start", F.lit(0))
        .unionByName(_estimates(central, keys, HALF_SAMPLE_FACTOR).withColumn("start", F.lit(1))))
    for _ in range(steps):
        near = points.join(now, keys).withColumn("distance", _distance())
        half = near.groupBy(*keys, "start").agg(F.percentile_approx("distance", 0.5, 1000).alias("most"))
        near = near.select(*keys, "start", *STATISTICS, "distance").join(half, [*keys, "start"])
        now = scratch.table(_estimates(near.where("distance <= most"), [*keys, "start"], HALF_SAMPLE_FACTOR))
    estimates = [c for c in now.columns if c not in (*keys, "start")]
    return now.groupBy(*keys).agg(*(F.min_by(c, F.struct("determinant", "start")).alias(c) for c in estimates))


def judge_quality(docs: DataFrame, cut_off: float = CUT_OFF, least_words: int = 50,
                  most_repeated_percent: int = 50) -> DataFrame:
    """Statistics, ``base_failed``, ``kept`` and ``distance`` (squared) per document.

    A NULL or empty text has no words and fails the base rules, which reject
    fewer than ``least_words`` words and more than ``most_repeated_percent``
    percent repeated words.  A missing language or source counts as an empty
    one.  Repeated rows are judged once each; other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        stats = scratch.table(_transformed(text_statistics(docs)).withColumn(
            "base_failed", (F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))))
        points = stats.where(~F.col("base_failed")).select("lang", "source", *STATISTICS)
        estimates = robust_estimates(points, scratch)
        judged = stats.join(estimates, ["lang", "source"], "left").withColumn("distance", _distance())
        return scratch.result(judged.select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("distance") <= cut_off)).alias("kept"), "distance"))
