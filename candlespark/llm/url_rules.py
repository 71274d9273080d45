"""Allow and block rules for URLs, matched by host suffix and path prefix.

A rule has a host and a path. It fits a URL if the URL's host is the rule's or
a subdomain of it and the URL's path starts with the rule's. Of several fitting
rules the longest (host and path together) wins; of equally long ones the one
with the longer host, then the one that blocks.

Each URL is expanded into its host suffixes combined with the prefixes of its
path that end in a slash. A rule has exactly one such expression: its host and
its path up to the last slash. URLs and rules meet by equal four-byte prefixes
of the expressions' SHA-256 digests; the full digest and the rest of the rule's
path are then compared. A URL gives no more expressions than the rules' deepest host and
path call for, whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from candlespark.llm.words import let

#: Rules up to this number are broadcast; larger lists are joined by shuffling.
MAX_BROADCAST_RULES = 100_000


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column, most: int) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``; those of up to ``most`` labels."""
    return let(
        F.split(host, r"\."),
        lambda parts: F.transform(
            F.sequence(F.greatest(F.lit(1), F.size(parts) - most + 1), F.size(parts)),
            lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."),
        ),
    )


def slash_prefixes(path: Column, most: int) -> Column:
    """Prefixes of the path that end in its first ``most`` slashes, and the empty one."""
    return let(
        F.split(path, "/"),
        lambda parts: F.transform(
            F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most))),
            lambda i: F.when(i == 0, F.lit("")).otherwise(
                F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))
            ),
        ),
    )


def digest(host: Column, prefix: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), prefix), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row for each distinct ``url``: url, host, path, rule, verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``); rows with a
    NULL in any of them are no rules, repeated rows count once. ``rule`` is the
    winning rule's host and path, NULL if none fits; the verdict is then
    ``default``. A NULL url has an empty host and path, as has one without
    ``://``; an empty host fits only a rule with an empty host. Other columns of
    either table are not read.
    """
    rules = (
        rules.select(
            F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
        )
        .dropna()
        .distinct()
        .withColumn("full", digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
        .withColumn("short", F.substring("full", 1, 8))
    )
    n, labels, slashes = rules.agg(
        F.count("*"), F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    if n <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    judged = urls.select("url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    expressions = (
        judged.select("url", "host", "path", F.explode(host_suffixes(F.col("host"), labels or 1)).alias("suffix"))
        .select("url", "path", "suffix", F.explode(slash_prefixes(F.col("path"), slashes or 0)).alias("prefix"))
        .select("url", "path", digest(F.col("suffix"), F.col("prefix")).alias("url_full"))
        .withColumn("short", F.substring("url_full", 1, 8))
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    best = (
        expressions.join(rules, "short")
        .where((F.col("url_full") == F.col("full")) & F.startswith(F.col("path"), F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(rank).alias("best"))
    )
    return judged.join(best.withColumnRenamed("url", "best_url"), F.col("url").eqNullSafe(F.col("best_url")), "left").select(
        "url",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
