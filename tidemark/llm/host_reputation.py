"""Filters addresses by the reputation of their hosts.

Pages labelled good or bad say little about a host with few of them. So each
host's share of good pages is shrunk towards that of its registered domain,
that towards its public suffix, and that towards all pages: the level above
gives the mean of a beta prior, and how much its members differ gives the
prior's weight. A host is blocked if even the upper bound of its posterior
share is below the least share wanted. Rules by host and path come first.

A null address, or one without ``://``, has an empty host and path: no rule
fits it, and as nothing speaks against it, it is allowed. Labels of pages that
are not there, and null labels, count for nothing. Each page gives one row,
repeated ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import sent_if_small, stored
from tidemark.llm.texts import ascii_lower, read_table

# Public suffixes of two labels: a general one before a country's code, and hosts that give each customer a name.
GENERAL = ("ac", "co", "com", "edu", "gob", "gov", "go", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
SHARED_HOSTS = ("blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "vercel.app", "web.app", "wordpress.com")
LONG_SUFFIX = rf"(?:^|\.)((?:{'|'.join(GENERAL)})\.[a-z][a-z]|{'|'.join(SHARED_HOSTS).replace('.', chr(92) + '.')})$"
ADDRESS = r"^(?:[0-9]+(?:\.[0-9]+){3}|\[.*\])$"

# Verdict, host with its subdomains, start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; A to Z in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def name_of(host: Column) -> Column:
    """The host's name or address, without a user before it or a port after it."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def suffix_of(host: Column) -> Column:
    """The public suffix under which the host's owner has a name; ``address`` for numeric addresses."""
    name = name_of(host)
    long = F.regexp_extract(name, LONG_SUFFIX, 1)
    return F.when(name.rlike(ADDRESS), "address").when(long != "", long).otherwise(F.substring_index(name, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and the label before it. An address is its own."""
    name = name_of(host)
    two = F.regexp_extract(name, LONG_SUFFIX, 1) != ""
    return F.when(name.rlike(ADDRESS), name).when(two, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def rule_column(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as (verdict, rule), else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((host == domain) | host.endswith("." + domain)) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule")),
        )
        for verdict, domain, start in longest_first
    ]
    return F.coalesce(*fits)


def _spread(level: DataFrame, mean: Column) -> float:
    """The weight, in pages, of a beta prior that explains how far members' shares lie from their parents'.

    By the method of moments; one row reaches the driver.
    """
    labelled = level.where("n > 0").select("n", (F.col("good") / F.col("n")).alias("share"), mean.alias("mean"))
    expected = F.col("mean") * (1 - F.col("mean"))
    sums = labelled.agg(
        F.sum(F.col("n") * F.pow(F.col("share") - F.col("mean"), 2)).alias("found"),
        F.sum(expected).alias("by_chance"),
        F.sum(F.col("n") * expected).alias("at_most"),
    ).first()
    if not sums["at_most"]:
        return 1.0
    between = max(0.0, sums["found"] - sums["by_chance"]) / max(1e-9, sums["at_most"] - sums["by_chance"])
    return min(1000.0, max(1.0, 1 / max(between, 1e-3) - 1))


def host_reputation(pages: DataFrame, labels: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """Per host: ``n`` labelled pages, ``good`` of them, and its posterior ``share`` with ``lower`` and ``upper``.

    ``labels`` has ``key`` and ``good`` (1 or 0, null: none). Pages are counted by
    host before anything else, so a host with most of the pages is one row.
    """
    outcomes = labels.where(F.col("good").isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min("good").alias("__good"))
    hosts = (
        pages.select(pages[key].alias("__key"), host_of(pages[url]).alias("host"))
        .join(outcomes, "__key", "left")
        .groupBy("host")
        .agg(F.count("__good").alias("n"), F.coalesce(F.sum("__good"), F.lit(0)).alias("good"))
        .where("host <> ''")
        .select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "n", "good")
    )
    hosts = stored(hosts, "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit((total["good"] or 0) / total["n"] if total["n"] else 1.0)
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    weight = _spread(suffixes, overall)
    suffixes = suffixes.select("suffix", ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("mean"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(suffixes, "suffix")
    weight = _spread(domains, F.col("mean"))
    domains = domains.select("domain", ((F.col("good") + weight * F.col("mean")) / (F.col("n") + weight)).alias("mean"))
    members = hosts.join(domains, "domain")
    weight = _spread(members, F.col("mean"))
    share = (F.col("good") + weight * F.col("mean")) / (F.col("n") + weight)
    # Two standard deviations of the beta posterior to each side.
    margin = 2 * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return (
        members.select("host", "n", "good", share.alias("share"))
        .withColumn("lower", F.greatest(F.lit(0.0), F.col("share") - margin))
        .withColumn("upper", F.least(F.lit(1.0), F.col("share") + margin))
    )


def filter_urls(
    pages: DataFrame, labels: DataFrame, least_share: float = 0.5, rules=RULES, url: str = "url", key: str = "page_id"
) -> DataFrame:
    """Per page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the host's ``upper`` bound."""
    blocked = sent_if_small(host_reputation(pages, labels, url, key).select("host", "upper"), "host-reputation")
    judged = pages.select(pages[key], host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    judged = judged.withColumn("__rule", rule_column(F.col("host"), F.col("path"), rules)).join(blocked, "host", "left")
    by_reputation = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return judged.select(
        key,
        "host",
        "path",
        F.col("__rule.rule").alias("rule"),
        F.coalesce(F.col("__rule.verdict"), by_reputation).alias("verdict"),
        "upper",
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's verdict; a page's outcome is the quality label that carries its id."""
    labels = read_table(spark, base, "labels", "doc_id", "quality").toDF("page_id", "good")
    return filter_urls(read_table(spark, base, "pages", "page_id", "url"), labels)
