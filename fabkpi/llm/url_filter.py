"""Host and path rules for URLs, matched by joins.

Each URL is expanded into the host suffixes and path prefixes that a rule could name. These
expressions meet the rules in an equi-join on a short hash prefix. The full digest then confirms
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.text import ascii_lower

#: Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path. Null and text without :// give two empty values."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per row of `pages`: its id, host, path, the winning rule and the verdict.

    `rules` has host, path and verdict. A rule fits its host and all subdomains where the URL's
    path starts with the rule's path. The rule with the longest host and path wins; of two equal
    rules with different verdicts, block wins. Where no rule fits, `rule` is null and the verdict
    is `default`. Repeated rows and null ids stay; an empty rule table gives the default to all.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    ).where("rule_host is not null and verdict is not null")
    # The distinct pairs of label count and path length, a few numbers however many rules there are.
    shapes = [
        (row[0], row[1])
        for row in rules.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()
    ]
    host, path = split_url(F.col(url_column))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    split = split.withColumn("site", F.xxhash64("host", "path"))
    if not shapes:
        return split.select(
            id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
        )
    candidates = F.array(
        *[
            F.when(
                (F.size("labels") >= n) & (F.length("path") >= size),
                F.struct(
                    F.array_join(F.slice("labels", F.greatest(F.size("labels") - n + 1, F.lit(1)), F.lit(n)), ".").alias("host"),
                    F.substring("path", 1, size).alias("path"),
                ),
            )
            for n, size in shapes
        ]
    )
    # Each address is judged once, however many pages have it.
    expressions = (
        split.select("site", "host", "path")
        .distinct()
        .withColumn("labels", F.split("host", r"\."))
        .select("site", "host", "path", F.explode(F.array_compact(candidates)).alias("x"))
        .withColumn("digest", _digest(F.col("x.host"), F.col("x.path")))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    listed = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)
    )
    rule = F.concat("rule_host", "rule_path")
    best = (
        expressions.join(listed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(
            F.max(F.struct(F.length(rule).alias("size"), F.col("verdict"), rule.alias("rule"))).alias("best"),
            F.first("site").alias("site"),
        )
        .select("site", "host", "path", "best.rule", "best.verdict")
    )
    # Joined on the hash too, so that Spark lays both sides out anew and can split a busy address.
    return split.join(best, ["site", "host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
