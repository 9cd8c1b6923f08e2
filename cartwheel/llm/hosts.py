"""URL filters: rules by host and path, and trust that spreads over links.

Rules decide the addresses they fit. For the others, the host decides, by
personalised PageRank over the links between hosts: trust starts at hosts with
allowed pages and follows links; distrust starts at hosts with blocked pages and
runs against the links, since a page that links to a bad host is suspect, not one
it links to. A host passes on a damped part of its rank, dealt among its links.

Many hosts that link to one bad host get little distrust each. So a neutral rank,
from pages that nothing decides, runs against the links as well, and a host is
blocked if most of all the rank it gets is distrust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

#: The part of its rank that a host passes on.
DAMPING = 0.7
#: Ranks are final when none changes by more than this.
TOLERANCE = 1e-6
#: Share of distrust in a host's rank above which it is blocked.
BLOCK_ABOVE = 0.5


def url_host(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (text like "example.com/en/", verdict) that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's."""
    match = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        match = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(match)
    return match


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts, from absolute and
    scheme-relative addresses in ``html``."""
    found = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(found).alias("link"))
    target = url_host(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    links = links.select("source", target.alias("target")).filter("source <> '' AND target <> '' AND source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def page_ranks(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank over ``links`` (source, target, n), for each column of
    ``seeds`` but ``host``: what a host starts with, plus ``damping`` times the rank of
    each host that links to it, times the share of that host's links.

    Hosts without a seed start with 0, and those without rank may have no row. The
    rank of hosts without links is not dealt to others."""
    names = [c for c in seeds.columns if c != "host"]
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    steps = links.join(out, "source").select("source", "target", (F.lit(damping) * F.col("n") / F.col("all")).alias("share"))
    steps = stored(steps, "host_rank")
    ranks = seeds
    if steps.isEmpty():
        return ranks
    while True:
        got = ranks.join(steps, ranks["host"] == steps["source"]).groupBy("target").agg(*[F.sum(F.col(c) * F.col("share")).alias(f"got_{c}") for c in names])
        new = got.withColumnRenamed("target", "host").join(seeds, "host", "full")
        new = stored(new.select("host", *[(F.coalesce(f"got_{c}", F.lit(0.0)) + F.coalesce(c, F.lit(0.0))).alias(c) for c in names]), "host_rank")
        old = ranks.select("host", *[F.col(c).alias(f"old_{c}") for c in names])
        change = F.greatest(F.lit(0.0), *[F.abs(F.coalesce(c, F.lit(0.0)) - F.coalesce(f"old_{c}", F.lit(0.0))) for c in names])
        moved = new.join(old, "host", "full").agg(F.max(change)).first()[0]
        ranks = new
        if (moved or 0.0) <= tolerance:
            return ranks


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], block_above: float = BLOCK_ABOVE) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rule`` is the rule that decides, or null; then the host's ranks do. A host
    starts with the shares of its pages that rules allow, block or leave open. If all
    are open, only what links bring counts for the host itself. Hosts that no
    distrust reaches are allowed, as are pages without a
    host; null and malformed addresses have an empty host and path. Repeated
    rows are judged alike."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = stored(judged.withColumn("match", match_rule(F.col("host"), F.col("path"), rules)), "host_rank")
    shares = judged.filter("host <> ''").groupBy("host").agg(
        *[(F.count_if(F.col("match.verdict") == v) / F.count("*")).alias(v) for v in ("allow", "block")]
    )
    shares = stored(shares.withColumn("open", 1 - F.col("allow") - F.col("block")), "host_rank")
    links = stored(host_links(pages), "host_rank")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    # Hosts known from links alone are open, too.
    known = links.select(F.col("target").alias("host")).distinct().join(shares, "host", "full")
    known = stored(known.na.fill({"allow": 0.0, "block": 0.0, "open": 1.0}), "host_rank")
    trust = page_ranks(links, known.select("host", F.col("allow").alias("good")))
    rest = page_ranks(back, known.select("host", F.col("block").alias("bad"), F.col("open").alias("neutral")))
    ranks = known.join(trust, "host").join(rest, "host")
    own = F.when(F.col("open") == 1, 1.0).otherwise(0.0)
    total = F.col("good") + F.col("bad") + F.col("neutral") - own
    blocked = ranks.filter((F.col("bad") > 0) & (F.col("bad") > block_above * total)).select("host", F.lit("block").alias("by_host"))
    return judged.join(stored(blocked, "host_rank"), "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", "by_host", F.lit("allow")).alias("verdict")
    )
