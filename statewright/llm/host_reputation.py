"""URL filtering by list rules and by an empirical-Bayes reputation of the host.

Some pages have a labelled outcome, good or bad.  A host's rate of bad pages is estimated
by a beta-binomial model whose prior comes from the host's registered domain, whose prior
comes from its suffix, whose prior comes from all labelled pages.  A host with few labelled
pages so stays close to its domain, and one with many is judged by its own record.  A page
is blocked when even the lower bound of its host's rate is above the limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.tables import LOWER, UPPER, Workspace

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second-level labels under which country domains register names, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path: Rule("block", "net/es/")."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, ADDRESS, 2)


def rule_for(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as struct(rule, verdict), or NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    choices = [F.when(r.fits(host, path), F.struct(F.lit(r.pattern).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def _suffix_and_domain(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    n = F.size(labels)
    shared = (n > 2) & (F.length(F.get(labels, n - 1)) == 2) & F.get(labels, n - 2).isin(*SHARED_LABELS)
    depth = F.when(shared, 2).otherwise(1)
    tail = lambda k: F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), k), ".")
    return hosts.withColumn("suffix", tail(depth)).withColumn("domain", tail(depth + 1))


def _strength(groups: DataFrame) -> float:
    """How many labelled pages the prior counts for, by the method of moments: the less
    that the rates of the groups differ beyond chance, the more.  Between 1 and 1000."""
    n, bad, prior = F.col("labelled"), F.col("bad"), F.col("prior")
    chance = prior * (1 - prior)
    # Over groups of n pages, E[(bad - n p)^2 - n p (1-p)] = n (n-1) p (1-p) / (strength + 1).
    row = groups.where("labelled > 1").agg(
        F.sum(n * (n - 1) * chance).alias("pairs"), F.sum(F.pow(bad - n * prior, 2) - n * chance).alias("excess")
    ).first()
    if not row["pairs"] or row["excess"] <= 0:
        return 1000.0
    return min(1000.0, max(1.0, row["pairs"] / row["excess"] - 1))


def host_reputations(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """Reputation of every host of ``pages``: host, labelled, bad, rate (posterior mean of
    the share of bad pages), lower and upper (its bounds, ``certainty`` deviations away).

    ``pages`` has page_id and host.  ``outcomes`` has page_id and bad (boolean); several
    outcomes of a page count as bad if any is, and NULL outcomes are ignored.  Without any
    outcome all rates are 0.5.
    """
    work = Workspace(spark, "host-reputation")
    judged = outcomes.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    counted = [F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")]
    hosts = work.store(_suffix_and_domain(pages.join(judged, "page_id", "left").groupBy("host").agg(*counted)))
    total = hosts.agg(F.sum("labelled"), F.sum("bad")).first()
    level = None
    prior = F.lit(((total[1] or 0) + 0.5) / ((total[0] or 0) + 1.0))
    for name in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(name) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", prior) if level is None else groups.join(level, keys[:-1])
        groups = work.store(groups)
        strength = F.lit(_strength(groups))
        alpha, size = strength * F.col("prior") + F.col("bad"), strength + F.col("labelled")
        level = groups.select(*keys, (alpha / size).alias("prior"))
        last = groups.withColumn("rate", alpha / size).withColumn("spread", certainty * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (size + 1)))
    return work.store(last.select(
        "host", "labelled", "bad", "rate",
        F.greatest(F.lit(0.0), F.col("rate") - F.col("spread")).alias("lower"), F.least(F.lit(1.0), F.col("rate") + F.col("spread")).alias("upper"),
    ))


def judge_urls(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.5) -> DataFrame:
    """One row per page row: page_id, host, path, rule, verdict (allow or block), rate, lower.

    The longest fitting rule decides; a page without one is blocked when the lower bound of
    its host's rate of bad pages exceeds ``limit``.  A URL that is NULL or has no ``://``
    has an empty host, which is judged like any other.  Repeated rows stay repeated; columns
    other than page_id and url are ignored.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputations(spark, pages, outcomes)
    by_method = F.when(F.col("lower") > limit, "block").otherwise("allow")
    ruled = pages.withColumn("found", rule_for(rules, F.col("host"), F.col("path")))
    return ruled.join(known, "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_method).alias("verdict"), "rate", "lower"
    )
