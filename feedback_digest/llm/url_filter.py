"""Allow and block rules for URLs, matched by a sorted sweep over nested key ranges.

A rule names a host and a path prefix and fits that host, its subdomains and every path that starts
so; of several fitting rules the longest wins. Host labels are reversed, so a rule's key
(``org.example/es/``) is a prefix of the keys of all pages below it: the rule covers one interval
of the sorted keys, and intervals are either nested or apart. Rules' starts and ends are sorted
among the page keys. The running number of open intervals is the height of the stack of active
rules, and the last rule opened at the current height is its top. Both are window functions, so the
whole match is SQL.

A page is looked up once for each parent domain that has rules. The rules of a domain are repeated
for ``SPREAD`` ranges of its pages, so pages of one large domain are swept by many tasks.
Equal addresses are matched once.

A null URL, or one without ``://``, has an empty host and path and fits no rule. Of two rules for
the same host and path, ``block`` counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPREAD = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(host, path, verdict) from pairs such as ``("block", "example.org/es/")``."""
    rows = [F.struct(F.lit(rule.partition("/")[0]).alias("host"),
                     F.lit("/" + rule.partition("/")[2]).alias("path"),
                     F.lit(verdict).alias("verdict")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), path).cast("binary")


def _events(rules: DataFrame, spread: int) -> DataFrame:
    """Where each rule's interval opens and closes, once for every range of pages."""
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = _key(F.col("host"), F.col("path"))
    # No UTF-8 text holds the byte FF, so it ends the interval of all keys with this prefix.
    edges = F.array(F.struct(key.alias("key"), F.lit(1).alias("step")),
                    F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step")))
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    return (rules.select(F.col("host").alias("domain"), rule.alias("opened"), F.explode(edges).alias("e"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
            .select("domain", "part", "e.key", "e.step",
                    F.when(F.col("e.step") == 1, F.col("opened")).alias("opened")))


def match_rules(pages: DataFrame, rules: DataFrame, default: str = "allow",
                spread: int = SPREAD) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict, from its column ``url``."""
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    depth = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 0
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    addresses = (pages.select("host", "path").filter("host != ''").distinct()
                 .withColumn("domain", F.explode(domains))
                 .join(rules.select(F.col("host").alias("domain")).distinct(), "domain", "left_semi"))
    looked_up = addresses.select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.lit(spread)).cast("int").alias("part"),
        _key(F.col("domain"), F.col("path")).alias("key"), F.lit(0).alias("step"),
        F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"), "host", "path")
    swept = looked_up.unionByName(_events(rules, spread), allowMissingColumns=True)
    # At one key, intervals open before the pages there are looked up.
    order = [F.col("key"), F.col("step").desc()]
    rows = (Window.unboundedPreceding, Window.currentRow)
    height = F.sum("step").over(Window.partitionBy("domain", "part").orderBy(*order).rowsBetween(*rows))
    top = F.last("opened", ignorenulls=True).over(
        Window.partitionBy("domain", "part", "height").orderBy(*order).rowsBetween(*rows))
    found = (swept.withColumn("height", height).withColumn("top", top)
             .filter("step = 0 AND height > 0").groupBy("host", "path")
             .agg(F.max(F.struct(F.length("top.rule").alias("n"), F.col("top"))).alias("best")))
    return (pages.join(found, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.top.rule"),
                          "verdict": F.coalesce("best.top.verdict", F.lit(default))}).drop("best"))
