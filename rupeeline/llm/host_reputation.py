"""Filtering pages by the reputation of their hosts.

Pages with a known outcome (allowed or blocked by a rule) say how good their host is.
Hosts with few such pages borrow from their registered domain, domains from their
suffix, and suffixes from all pages: the share of good pages at each level is the
mean of a beta prior for the level below, and how strongly the levels below keep to
it is estimated from how much they differ. A page without a rule is blocked if even
the upper bound of its host's posterior share of good pages is below ``least``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import join_hot, join_narrow, settled

LEVELS = ("suffix", "domain", "host")
# Below a country's two letters, domains are registered under these names, as in example.co.uk.
REGISTRIES = ("ac", "co", "com", "edu", "gob", "gov", "go", "mil", "ne", "net", "nom", "or", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that a host's owner has registered, and the suffix below which it was. A port belongs to neither."""
    names = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    below = (F.size(names) > 2) & (F.length(F.element_at(names, -1)) == 2) & F.try_element_at(names, F.lit(-2)).isin(*REGISTRIES)
    last = lambda n: F.array_join(F.slice(names, F.greatest(F.size(names) - n + 1, F.lit(1)), n), ".")
    return F.when(below, last(3)).otherwise(last(2)), F.when(below, last(2)).otherwise(last(1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest (host, path, verdict) rule that fits, or nulls.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    text = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text, verdict = F.when(fits, rule_host + rule_path).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], least: float = 0.5, bound: float = 1.645) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share, upper_bound) for every row of ``pages(page_id, url)``.

    The verdict is the rule's where one fits, else that of the host's reputation.
    ``bound`` is the distance of the upper bound from the mean in standard deviations.
    Without any rule that fits, the share is 0.5 everywhere and all pages are allowed.
    A null URL, or one without ``://``, has an empty host and path; all such pages share
    their host's reputation. Repeated rows are judged, and count, one by one.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    split = split.withColumn("rule", rule).withColumn("said", said)
    domain, suffix = registered_domain(F.col("host"))
    hosts = settled(split.groupBy("host").agg(F.count(F.when(F.col("said") == "allow", 1)).alias("good"), F.count("said").alias("n"),
                                                F.count("*").alias("pages"))
                    .withColumn("domain", domain).withColumn("suffix", suffix))
    share = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("share")).select(F.coalesce("share", F.lit(0.5)).alias("share"))
    known = hosts.join(F.broadcast(share))
    for level in LEVELS:
        sums = known.groupBy(level).agg(F.sum("good").alias("g"), F.sum("n").alias("m"), F.first("share").alias("above"))
        sums = sums.join(F.broadcast(_strength(sums)))
        mass = F.col("strength") + F.col("m")
        sums = sums.select(level, ((F.col("strength") * F.col("above") + F.col("g")) / mass).alias("new"), mass.alias("mass"))
        known = settled(join_narrow(known.drop("mass"), sums, level, max_rows=100_000).withColumn("share", F.col("new")).drop("new"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("mass") + 1))
    judged = known.select("host", "pages", F.col("share").alias("good_share"), F.least(F.lit(1.0), F.col("share") + bound * spread).alias("upper_bound"))
    return join_hot(split, judged, "host", "pages").select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(F.col("upper_bound") < least, "block").otherwise("allow")).alias("verdict"), "good_share", "upper_bound")


def _strength(groups: DataFrame) -> DataFrame:
    """How many pages the prior counts for, by the method of moments: few if groups differ much, at most 1000."""
    off = (F.col("g") - F.col("m") * F.col("above")) ** 2
    noise = F.col("m") * F.col("above") * (1 - F.col("above"))
    # The squared error of a group of m pages is noise * (1 + (m - 1) / (strength + 1)) on average.
    likeness = F.sum(off - noise) / F.sum(noise * (F.col("m") - 1))
    likeness = F.when(F.sum(noise * (F.col("m") - 1)) > 0, likeness).otherwise(1 / 11)
    return groups.where("m > 0").agg(F.coalesce(likeness, F.lit(1 / 11)).alias("rho")).select(
        (1 / F.least(F.greatest("rho", F.lit(1 / 1001)), F.lit(0.5)) - 1).alias("strength"))
