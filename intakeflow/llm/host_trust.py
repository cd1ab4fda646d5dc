"""Verdicts on web pages from host rules and from trust that spreads along links.

Pages that a rule fits get its verdict. The other hosts are judged by the link
graph: hosts send trust to the hosts they link to by the share of their pages that
rules allow, and distrust back to the hosts that link to them by the share that rules
block. What counts is what reaches a host from others. Both are personalised PageRank, on the host edges and on the reversed edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKS = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class HostRule:
    """Allow or block a host and its subdomains, where the path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    `rules` is a hand-kept list (hundreds at most): it becomes one expression.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_edges(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links between different hosts as (src, dst, links); relative links stay on their host."""
    found = pages.select(host_of(F.col(url)).alias("src"),
                         F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKS), F.lit(1))).alias("dst"))
    return (found.withColumn("dst", F.translate("dst", UPPER, LOWER)).where("src != dst and src != '' and dst != ''")
            .groupBy("src", "dst").agg(F.count("*").alias("links")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, left: float = 0.01) -> DataFrame:
    """Personalised PageRank of several walks at once, as (walk, host, mass).

    `edges` has (walk, src, dst, links) and `seeds` (walk, host, mass). Each round
    passes the damped mass on, split over a host's edges by their links. A walk ends
    when no more than the share `left` of what its first round moved is still on its
    way, whatever the other walks do. Mass that reaches a host without edges stays there.
    A host's own seed is not part of its mass, only what comes back to it over links.
    """
    total = edges.groupBy("walk", "src").agg(F.sum("links").alias("total"))
    shares = cut_lineage(edges.join(total, ["walk", "src"]).select(
        "walk", F.col("src").alias("host"), "dst", (F.col("links") / F.col("total")).alias("share")))
    moving = cut_lineage(seeds)
    steps, start = [], None
    while start is None or moved:
        moving = cut_lineage(moving.join(shares, ["walk", "host"]).groupBy("walk", F.col("dst").alias("host")).agg(
            F.sum(F.col("mass") * F.col("share") * damping).alias("mass")))
        steps.append(moving)
        moved = {r.walk: r.mass for r in moving.groupBy("walk").agg(F.sum("mass").alias("mass")).collect()}
        start = moved if start is None else start
        moved = {w: mass for w, mass in moved.items() if mass > left * start[w]}
        moving = moving.where(F.col("walk").isin(list(moved)))
    together = steps[0]
    for step in steps[1:]:
        together = together.unionByName(step)
    return together.groupBy("walk", "host").agg((F.sum("mass") * (1 - damping)).alias("mass"))


def judge_pages(pages: DataFrame, rules: list[HostRule], key: str = "page_id", url: str = "url", html: str = "html",
                limit: float = 0.5) -> DataFrame:
    """Every page with `host`, `path`, the fitting `rule` or null, and `verdict` (allow or block).

    Where no rule fits, a host is blocked when distrust makes up more than `limit`
    of all the trust and distrust that reach it. Hosts that neither reaches, and
    urls without a host, are allowed; so one blocked page does not block the others of
    its host. Null html has no links. Rows that repeat a key are judged one by one, and an
    empty table gives no rows. Also returns `trust` and `distrust`.
    """
    at = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = at.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).select(
        key, "host", "path", "fit.rule", "fit.verdict")
    share = {v: F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)) for v in ("allow", "block")}
    hosts = ruled.where("host != ''").groupBy("host").agg(share["allow"].alias("trust"), share["block"].alias("distrust"))
    seeds = hosts.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (walk, mass)")).where("mass > 0")
    links = cut_lineage(host_edges(pages, url, html))
    walks = links.select(F.lit("trust").alias("walk"), "src", "dst", "links").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src"), "links"))
    masses = spread(walks, seeds).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("walk") == w, F.col("mass"))), F.lit(0.0)).alias(w) for w in ("trust", "distrust")])
    judged = F.when(F.col("distrust") > limit * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return ruled.join(masses, "host", "left").select(
        key, "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
