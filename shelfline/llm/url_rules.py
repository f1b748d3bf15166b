"""Allow and block rules for URLs, by a sorted sweep over reversed host names.

A host's key is its labels in reverse, each followed by a dot: ``www.example.net`` becomes
``net.example.www.``. All hosts below a rule's host then lie in one interval of keys that starts at the
rule's own key, and such intervals nest. Rules and pages are sorted together by key and swept in
order. The sweep keeps a stack with one place per number of labels, holding the latest rules that
opened there; those whose key is a prefix of a page's key are still open and concern the page.

Ranges of keys are swept in parallel. Each starts with the stack that the ranges before it leave
behind, one small row per range. Pages are ranged by key and id, so a host with any share of the pages
is spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import job_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty for NULL or text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``rule, verdict`` rows from pairs like ``("example.net/en/", "allow")``."""
    pairs = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*pairs)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    A rule ``host/path`` concerns its host and all hosts below it, where the URL's path starts with the
    rule's. The longest such rule decides, of two equally long ones that with the longer host; without
    one, ``rule`` is NULL and the verdict is ``default``. Pages without a readable URL have an empty host and
    path, and no rule concerns them. Repeated pages are judged each. Rules of one host travel together.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    page = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns(
        {"key": _key(F.col("host")), "depth": F.lit(None).cast("int"), "opened": F.lit(None).cast("array<struct<path:string,rule:string,verdict:string>>")}
    )
    rule_host = F.substring_index("rule", "/", 1)
    entry = F.struct(F.substring(F.col("rule"), F.length(rule_host) + 1, F.length("rule")).alias("path"), "rule", "verdict")
    opening = rules.dropna().groupBy(rule_host.alias("host")).agg(F.collect_set(entry).alias("opened")).select(
        F.lit(None).cast("long").alias("page_id"), "host", F.lit(None).cast("string").alias("path"), _key(F.col("host")).alias("key"),
        F.size(F.split("host", r"\.", -1)).alias("depth"), "opened",
    )
    depths = [r.depth for r in opening.select("depth").distinct().collect()]  # at most the labels of a host name
    if not depths:
        return page.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    stack = {d: f"open{d}" for d in sorted(depths)}

    # Written once, so that the sweep and the stacks between ranges see the same ranges.
    ranges, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), job_dir(spark, "url-ranges")
    ranged = page.unionByName(opening).repartitionByRange(ranges, "key", F.col("depth").isNull(), "page_id")
    ranged.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    swept = spark.read.parquet(folder)

    latest = lambda d, column, order: F.last(F.when(F.col("depth") == d, column), ignorenulls=True).over(order)
    entries = F.struct("key", "opened")
    in_range = Window.partitionBy("range").orderBy("key", F.col("depth").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range that opens rules, so this order fits one task.
    ends = swept.where("depth is not null").groupBy("range").agg(
        *[F.max(F.when(F.col("depth") == d, entries)).alias(name) for d, name in stack.items()]
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = spark.range(ranges).select(F.col("id").cast("int").alias("range")).join(ends, "range", "left")
    carried = every.select("range", *[F.last(name, ignorenulls=True).over(before).alias(f"carried_{name}") for name in stack.values()])

    stacked = swept.select("*", *[latest(d, entries, in_range).alias(name) for d, name in stack.items()]).where("depth is null")
    stacked = stacked.join(carried, "range", "left")
    places = [F.coalesce(name, f"carried_{name}") for name in stack.values()]
    still_open = F.flatten(F.array(*[F.when(F.col("key").startswith(p["key"]), p["opened"]).otherwise(F.array()) for p in places]))
    fitting = F.filter(still_open, lambda r: F.col("path").startswith(r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]).alias("length"), (F.length(r["rule"]) - F.length(r["path"])).alias("host_length"), r["rule"].alias("rule"), r["verdict"].alias("verdict")
    ))
    longest = F.array_max(ranked)
    return stacked.withColumn("longest", longest).select(
        "page_id", "host", "path", F.col("longest.rule").alias("rule"), F.coalesce("longest.verdict", F.lit(default)).alias("verdict")
    )
