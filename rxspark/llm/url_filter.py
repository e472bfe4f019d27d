"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path. It fits that host and all its subdomains when the URL's path
starts with the rule's path. Every URL is expanded into the expressions that could be rules
(each host suffix and path prefix of a length some rule has); these meet the rules in an
equi-join on a short prefix of their digests and are confirmed on the full digest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.sources.tables import read_table

SITE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX = 8


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "action string, rule_host string, rule_path string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty when it is null or has no ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def expression_digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; one output row per input row.

    The longest fitting rule (host and path together, then the longer host, then ``block``)
    decides; where none fits, ``rule`` is null and ``verdict`` is ``default``. Existing columns
    of those names are replaced. Each distinct host and path is judged once, so a popular site
    costs no more than a rare one. With no rules at all every URL gets the default.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    depths = [r[0] for r in rules.select(F.size(F.split("rule_host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]
    texts = lambda found: F.array_distinct(F.array(*found).cast("array<string>"))
    suffixes = texts([F.substring_index("host", ".", -n) for n in depths])
    prefixes = texts([F.substring("path", 1, n) for n in lengths])
    keyed = rules.withColumn("digest", expression_digest(F.col("rule_host"), F.col("rule_path"))) \
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
    tried = (parted.select("host", "path").distinct()
             .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("starts"))
             .select("host", "path", "suffix", F.explode("starts").alias("start"))
             .withColumn("tried", expression_digest(F.col("suffix"), F.col("start")))
             .withColumn("prefix", F.substring("tried", 1, PREFIX_HEX)))
    best = (tried.join(keyed, "prefix").where(F.col("tried") == F.col("digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"),
                                F.length("rule_host").alias("host_size"), F.col("action"),
                                F.concat("rule_host", "rule_path").alias("text"))).alias("best")))
    return parted.join(best, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.text").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))


def site_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the site rules for every page of the table folder ``root``."""
    judged = judge_urls(read_table(spark, root, "pages"), rule_table(spark, SITE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
