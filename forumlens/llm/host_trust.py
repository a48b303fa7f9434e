"""Judge pages by URL rules, and by the trust that flows along links where no rule fits.

Hosts with allowed pages are trusted seeds, hosts with blocked pages blocked seeds.  Trust
follows links (a host that a trusted one links to is likely sound); distrust runs against them
(a host that links to a blocked one is likely not).  Both are personalised PageRanks over the
host graph.  A host whose distrust exceeds its trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.llm.words import lower_ascii

#: Share of a host's rank that its links pass on, and the share of all rank left to pass at the end.
DAMPING = 0.5
#: Ranks are summed up to this remainder at least; then until no verdict depends on what is left.
REMAINDER, ROUNDING = 1e-3, 1e-12
LINK = r"""(?i:href)\s*=\s*["']?[A-Za-z][A-Za-z0-9+.-]*://([^/?#"'<>\s]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path of ``url`` with its leading slash; may be empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as struct (rule, verdict); NULL if none does."""
    tests = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*tests)


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between different hosts of ``pages`` (host, html).

    A link to another host counts once a page.  A host and the one it is a subdomain of are
    linked both ways, if both have pages.
    """
    links = F.when(F.contains("html", F.lit("://")), F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    linked = (pages.select(F.col("host").alias("src"), F.explode(links).alias("dst")).withColumn("dst", lower_ascii(F.col("dst")))
              .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("dst"))
    family = parents.join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi")
    family = family.select("src", "dst").union(family.select("dst", "src")).withColumn("weight", F.lit(1.0))
    return (linked.union(family).where("src != dst AND src != '' AND dst != ''")
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def host_trust(pages: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that either reaches.  ``pages``: (host, html, verdict)."""
    links = host_edges(pages)
    both = links.withColumn("kind", F.lit("allow")).union(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("block").alias("kind")))
    total = both.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    edges = stored(both.join(total, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.col("total")).alias("share")))
    seeds = pages.where("verdict IS NOT NULL AND host != ''").groupBy(F.col("verdict").alias("kind"), "host").count()
    sizes = seeds.groupBy("kind").agg(F.sum("count").alias("all"))
    start = stored(seeds.join(F.broadcast(sizes), "kind").select("kind", "host", (F.col("count") / F.col("all")).alias("rank")))
    ranks, moving, left = [start], start, 1.0
    # Each turn passes on what the last one brought, so the sum of all turns is the rank.
    while True:
        moving = stored(moving.join(edges, ["kind", "host"]).groupBy("kind", F.col("dst").alias("host"))
                        .agg((DAMPING * F.sum(F.col("rank") * F.col("share"))).alias("rank")))
        left *= DAMPING
        if moving.isEmpty():
            break
        seen = reduce(DataFrame.union, ranks)
        ranks.append(moving)
        if left <= REMAINDER and moving.join(seen.select("kind", "host").distinct(), ["kind", "host"], "left_anti").isEmpty():
            # No turn reaches another host any more.  Can what is left change a verdict?
            open_ones = summed_ranks(ranks).where((F.col("trust") > 0) & (F.col("distrust") > 0)
                                                  & (F.abs(F.col("trust") - F.col("distrust")) <= left))
            if left <= ROUNDING or open_ones.isEmpty():
                break
    return summed_ranks(ranks)


def summed_ranks(turns: list[DataFrame]) -> DataFrame:
    """(host, trust, distrust) from the (kind, host, rank) of all turns."""
    rank = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)) for k in ("allow", "block")}
    return (reduce(DataFrame.union, turns).groupBy("host")
            .agg(rank["allow"].alias("trust"), rank["block"].alias("distrust")))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_column: str = "page_id") -> DataFrame:
    """One row for each row of ``pages`` (``id_column``, url, html): id, host, path, rule, verdict, trust, distrust.

    A page follows its longest fitting rule.  Without one it is blocked if its host's distrust
    exceeds its trust.  NULL urls and urls without ``://`` have an empty host and path and are
    allowed, as are hosts that no seed reaches.  Repeated rows and NULL ids keep their rows.
    """
    rows = (pages.select(F.col(id_column).alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    trust = host_trust(rows.select("host", "html", F.col("fit.verdict").alias("verdict")))
    own = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return rows.drop("html").join(trust, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", own).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
