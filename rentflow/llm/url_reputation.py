"""URL filter: explicit rules first, empirical-Bayes host reputation for the rest.

Labelled outcomes of pages are counted per host. A host with few labels says
little about itself, so its rate of bad pages is shrunk towards its registered
domain's rate, the domain's towards its suffix's, and the suffix's towards the
overall rate, each with a beta-binomial prior whose strength is estimated from
the data. A host is blocked when the lower bound of its posterior rate is high.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import stored
from rentflow.sources.tables import scan_table

#: (verdict, host, path beginning): what a page's host, or a host it lies under, and its path must match.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Second labels below which names are registered where a country's two letters follow, as in co.uk.
SHARED = ["ac", "co", "com", "edu", "gob", "gouv", "gov", "govt", "gv", "ltd", "me", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "sch"]
IP_ADDRESS = r"^(\[.*\]|\d{1,3}(\.\d{1,3}){3})$"
#: A host is blocked when its rate of bad pages is above this with about 95 % certainty.
MOST_BAD = 0.5
DEVIATIONS = 1.645


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct<verdict, rule>; null if none does. Of equal ones, block wins."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, own, begin in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(begin)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(own + begin).alias("rule"))).otherwise(found)
    return found


def domain_of(host: Column) -> Column:
    """The registered domain: one label more than the suffix. An IP address is its own domain; ports don't count."""
    name = without_port(host)
    return (F.when(name.rlike(IP_ADDRESS), name).when(suffix_of(host).contains("."), F.substring_index(name, ".", -3))
            .otherwise(F.substring_index(name, ".", -2)))


def suffix_of(host: Column) -> Column:
    """What anyone can register a name below: the last label, or two as in co.uk. All IP addresses share the suffix ''."""
    name = without_port(host)
    two = F.substring_index(name, ".", -2)
    return (F.when(name.rlike(IP_ADDRESS), "").when(two.rlike(rf"^({'|'.join(SHARED)})\.[a-z]{{2}}$"), two)
            .otherwise(F.substring_index(name, ".", -1)))


def without_port(host: Column) -> Column:
    return F.regexp_replace(host, r":\d*$", "")


def strength(units: DataFrame) -> float:
    """How many labelled pages the parent's rate is worth, by the method of moments.

    ``units``: n, bad, and rate, the rate of each unit's parent.
    """
    p = F.col("rate")
    row = units.filter("n > 0").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("units"),
        F.sum(F.pow(F.col("bad") - F.col("n") * p, F.lit(2)) / F.col("n")).alias("spread"),
        F.sum(p * (1 - p)).alias("chance"), F.sum(p * (1 - p) * (F.col("n") - 1)).alias("room")).first()
    if not row["n"] or not row["room"] or row["spread"] <= row["chance"]:
        return 1000.0  # units differ no more than chance makes them
    alike = min((row["spread"] - row["chance"]) / row["room"], 1.0)
    return min(max((1 - alike) / alike, 0.5), 1000.0)


def reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """host, n, bad, rate (posterior mean) and bound (lower bound) of every host of ``pages``.

    ``pages``: page_id, host. ``outcomes``: page_id, bad (0 or 1; null is no
    outcome). Hosts without outcomes get what their domain suggests. Without
    any outcome, every rate is 0.
    """
    told = outcomes.filter("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = stored(pages.join(told, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))), "hosts")

    def shrink(units: DataFrame) -> DataFrame:
        m = strength(units)
        return units.withColumn("rate", (F.col("bad") + m * F.col("rate")) / (F.col("n") + m)).withColumn("weight", F.col("n") + m)

    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = F.lit((total["bad"] or 0) / max(total["n"] or 0, 1))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = shrink(hosts.groupBy("suffix").agg(*sums).withColumn("rate", overall)).select("suffix", "rate")
    domains = shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")).select("domain", "rate")
    rated = shrink(hosts.join(domains, "domain"))
    rate = F.col("rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("weight") + 1))
    return rated.select("host", "n", "bad", "rate", F.greatest(rate - DEVIATIONS * deviation, F.lit(0.0)).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] | None = None, most_bad: float = MOST_BAD) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's reputation for every row of ``pages`` (page_id, url).

    A null url, or one without ``://``, has an empty host and path and is
    judged like any other host. Repeated rows stay. Empty tables give no rows.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = reputation(parts.select("page_id", "host"), outcomes)
    rule = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    return (parts.withColumn("found", rule).join(known, "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bound") > most_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("rate").alias("bad_rate"), F.col("bound").alias("bad_rate_bound"), F.col("n").alias("n_labelled")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url; a page is bad where its labels call it low in quality or toxic."""
    labels = scan_table(spark, folder, "labels")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.coalesce("quality", "toxic").isNotNull(), 0)
    return judge_urls(scan_table(spark, folder, "pages").select("page_id", "url"),
                      labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
