"""Judge page addresses by rules, and unlisted hosts by whom they link to.

A rule names a host (with all its subdomains) and the start of a path.  Pages
that no rule fits are judged by their host's place in the link graph: trust
spreads along the links from hosts with allowed pages, as a personalised
PageRank; distrust spreads from hosts with blocked pages against the links, to
those that point at them.  A host starts with the shares of its pages that rules
allow and block, and one with more distrust than trust is blocked.  Subdomains and their parent domains count as linked both ways.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.scratch import Scratch

LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclasses.dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str  # "allow" or "block"


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address; both empty if it is NULL or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    return F.translate(F.regexp_extract(rest, r"(?s)^[^/]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"(?s)/.*$", 0)


def _suffixes(host: Column, least_labels: int = 1) -> Column:
    """The host and its parent domains, longest first."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - least_labels + 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(labels, i, n), "."))


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of different hosts, from ``host`` and ``html``."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), 1))).alias("dst"))
    links = links.select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    chain = pages.select("host").distinct().select(_suffixes(F.col("host"), 2).alias("up"))
    up = chain.select(F.explode(F.arrays_zip(F.col("up").alias("src"), F.expr("slice(up, 2, size(up))").alias("dst")))
                      .alias("e")).select("e.src", "e.dst").where("dst is not null")
    return links.union(up).union(up.select("dst", "src")).where("src != dst and src != '' and dst != ''").distinct()


def propagate(edges: DataFrame, seeds: DataFrame, scratch: Scratch, damping: float = 0.85,
              rounds: int = 12) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank along and against the edges.

    ``seeds`` has (host, trust, distrust) with the restart weights, which are
    not scaled, so both ranks can be compared.  After r rounds the ranks are
    within ``damping`` ** r of their limits.
    """
    arcs = edges.select(F.lit(True).alias("forward"), "src", "dst").union(
        edges.select(F.lit(False), "dst", "src"))
    degree = arcs.groupBy("forward", "src").agg(F.count("*").alias("degree"))
    arcs = scratch.table(arcs.join(degree, ["forward", "src"]).select(
        "forward", "src", "dst", (damping / F.col("degree")).alias("share")))
    restart = scratch.table(seeds.select(F.lit(True).alias("forward"), "host", F.col("trust").alias("rank")).union(
        seeds.select(F.lit(False), "host", "distrust")).where("rank > 0"))
    ranks = restart
    for _ in range(rounds):
        moved = arcs.join(ranks.withColumnRenamed("host", "src"), ["forward", "src"]).select(
            "forward", F.col("dst").alias("host"), (F.col("share") * F.col("rank")).alias("rank"))
        back = restart.select("forward", "host", (F.col("rank") * (1 - damping)).alias("rank"))
        ranks = scratch.table(moved.union(back).groupBy("forward", "host").agg(F.sum("rank").alias("rank")))
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("forward"), F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(~F.col("forward"), F.col("rank"))), F.lit(0.0)).alias("distrust"))


def _fitting(rules: Column, path: Column) -> Column:
    """The longest rule whose path starts the given one, or NULL."""
    return F.array_max(F.filter(rules, lambda r: F.startswith(path, r["path"])))


def judge_urls(pages: DataFrame, rules: list[Rule], tolerance: float = 1.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) per row of ``pages``.

    The longest fitting rule decides; ``rule`` is NULL where none fits and the
    host's ranks decide: it is blocked if its distrust is more than
    ``tolerance`` times its trust.  Hosts that nothing reaches, NULL addresses
    and addresses without a host are allowed.  Repeated rows are
    judged once each; columns other than page_id, url and html are ignored.
    """
    spark = pages.sparkSession
    host, path = address_parts(F.col("url"))
    table = spark.createDataFrame([(r.host, r.path, r.verdict, r.host + r.path) for r in rules],
                                  "on string, path string, verdict string, rule string")
    with Scratch(spark) as scratch:
        split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
        judged = scratch.table(split.select("page_id", "host", "path"))
        hosts = judged.groupBy("host").agg(F.count("*").alias("pages"))
        reach = hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("on")).join(table, "on").groupBy(
            "host").agg(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "path", "verdict"))
                        .alias("rules"))
        ruled = judged.join(reach, "host", "left").withColumn("best", _fitting(F.col("rules"), F.col("path")))
        verdict = F.coalesce("best.verdict", F.lit(""))
        seeds = scratch.table(ruled.where("host != ''").groupBy("host").agg(
            F.avg((verdict == "allow").cast("double")).alias("trust"),
            F.avg((verdict == "block").cast("double")).alias("distrust")))
        edges = scratch.table(host_edges(split))
        ranks = propagate(edges, seeds, scratch)
        known = reach.join(ranks, "host", "full")
        ruled = judged.join(known, "host", "left").withColumn("best", _fitting(F.col("rules"), F.col("path")))
        trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
        return scratch.result(ruled.select(
            "page_id", "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.when(distrust > tolerance * trust, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
            trust.alias("trust"), distrust.alias("distrust")))
