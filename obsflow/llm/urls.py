"""URL filters: which rule of a block or allow list decides about each page.

A host's canonical key is its labels from the right, each ended by a dot, so a rule's host
with all its subdomains is one interval of keys, and the intervals of nested hosts nest.
A sorted sweep over hosts and interval ends keeps the stack of rules active at each host.
Only distinct hosts are swept, so a host with a third of all pages is one row there; each
page then takes the longest rule of its host's stack whose path begins its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path and verdict of the rules used unless others are given.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def key_of(labels: Column) -> Column:
    """``com.example.www.`` for the labels of ``www.example.com`` from the right."""
    return F.concat(F.array_join(labels, "."), F.lit("."))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules for each of the distinct ``hosts`` (a column ``host``), as an array ``rules``.

    The sweep runs within each two-label domain.  Rules for a single label, such as ``com``,
    span many domains and are looked up by that label.
    """
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict")
    by_host = (rules.dropna(subset=["host", "path", "verdict"]).withColumn("labels", reversed_labels(F.col("host")))
               .groupBy("labels").agg(F.collect_set(rule).alias("rules")))
    top = by_host.filter("size(labels) = 1").select(F.col("labels")[0].alias("top"), F.col("rules").alias("top_rules"))
    nested = by_host.filter("size(labels) > 1")

    # The stack from a rule's host on holds its own and all enclosing hosts' rules; where the
    # host's interval ends, only the enclosing ones are left.
    enclosing = nested.select(F.col("labels").alias("outer"), F.col("rules").alias("outer_rules"))
    stacks = (nested.select("labels", F.explode(F.expr("transform(sequence(2, size(labels)), n -> slice(labels, 1, n))")).alias("outer"))
              .join(enclosing, "outer").groupBy("labels")
              .agg(F.flatten(F.collect_list("outer_rules")).alias("begun"),
                   F.flatten(F.collect_list(F.when(F.size("outer") < F.size("labels"), F.col("outer_rules")))).alias("ended")))
    domain = key_of(F.slice("labels", 1, 2)).alias("domain")
    begins = stacks.select(domain, key_of(F.col("labels")).alias("key"), F.col("begun").alias("stack"))
    # A slash sorts right after the dot, and so after every key inside the interval.
    ends = stacks.select(domain, F.concat(F.array_join("labels", "."), F.lit("/")).alias("key"), F.col("ended").alias("stack"))

    labelled = hosts.withColumn("labels", reversed_labels(F.col("host")))
    swept = labelled.select(domain, key_of(F.col("labels")).alias("key"), "host", F.col("labels")[0].alias("top"))
    sweep = Window.partitionBy("domain").orderBy("key", F.col("host").isNotNull())
    active = (swept.unionByName(begins.unionByName(ends), allowMissingColumns=True)
              .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("host is not null"))
    none = F.array().cast(top.schema["top_rules"].dataType)
    return active.join(top, "top", "left").select(
        "host", F.concat(F.coalesce("top_rules", none), F.coalesce("stack", none)).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all subdomains
    where the page's path starts with its own, and the longest decides (of equally long ones
    the last in order of text).  A page that no rule fits has a NULL rule and the ``default``
    verdict.  A NULL url or one without ``://`` has an empty host and path.  Columns so
    named are replaced; all rows are kept.
    """
    parted = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    active = active_rules(parted.select("host").distinct(), rules).withColumnRenamed("rules", "_rules")
    fitting = F.filter("_rules", lambda r: F.col("path").startswith(r["path"]))
    return (parted.join(active, "host", "left").withColumn("_rule", F.array_max(fitting))
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", F.lit(default))})
            .drop("_rules", "_rule"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every row of ``pages`` by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    judged = judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
