"""Allow and block rules for URLs, looked up by hash prefix.

A rule names a host, its subdomains included, and the beginning of a path,
such as ``example.com/en/``. A URL is expanded into every host suffix joined
to every folder of its path. These expressions meet the rules by the first
digits of their SHA-256 digest in an equi-join; full digests and the rest of
the rule's path then confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
BROADCAST_RULES = 100_000
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, in lower case; empty if none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and the domains above it, of at most ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    return F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_folders(path: Column, most_folders: int) -> Column:
    """The empty prefix and each prefix that ends in ``/``, up to ``most_folders`` of them."""
    parts = F.split(path, "/")
    counts = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_folders)))
    return F.transform(counts, lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))


def rule_index(rules: DataFrame) -> DataFrame:
    """Rules (``rule``, ``verdict``) with the digest they are found by."""
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    return (rules.where(F.col("rule").isNotNull() & (host != ""))
            .select("rule", "verdict", host.alias("rule_host"), path.alias("rule_path"))
            .withColumn("digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", "(?s)^(.*/)", 1)), 256))
            .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of each row's URL.

    The longest fitting rule decides; of equally long ones the one with the
    longer host, then a blocking one. URLs that no rule fits get ``default``.
    A null URL, or one without ``://``, has an empty host and path. Repeated
    rows and null ids are kept, each with its verdict.

    Rules go to every task only if there are at most 100,000; a larger set is
    joined by shuffle, where adaptive execution splits the digests of common
    domains. A row's expressions are reduced in the task that made them.
    """
    index = rule_index(rules)
    labels, folders = index.agg(F.max(F.size(F.split("rule_host", r"\."))),
                                F.max(F.size(F.split("rule_path", "/")))).first()
    if index.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    url = F.col("url")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .groupBy("id", "url").agg(F.count("*").alias("copies")))
    expressions = (rows.withColumn("path", url_path(url))
                   .withColumn("suffix", F.explode(host_suffixes(url_host(url), labels or 1)))
                   .withColumn("folder", F.explode(path_folders(F.col("path"), folders or 0)))
                   .withColumn("found_by", F.sha2(F.concat("suffix", "folder"), 256)))
    same_prefix = F.substring("found_by", 1, PREFIX_DIGITS) == index["prefix"]
    confirmed = (F.col("found_by") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    match = F.when(confirmed, F.struct(
        F.length("rule").alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    return (expressions.join(index, same_prefix, "left")
            .groupBy("id", "url").agg(F.max("copies").alias("copies"), F.max(match).alias("match"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                    "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict")))
