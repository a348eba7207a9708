"""URL rules: allow or block pages by host and path, as block lists of any size state them.

Each URL is expanded into every pair of a host suffix and a path prefix that a rule could name, and the
pairs meet the rules in an equi-join on a short hash prefix. Full digests then confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def _digest(rule: Column) -> Column:
    return F.sha2(rule, 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    ``rules`` holds ``verdict`` (allow or block), ``host`` and ``path``; paths end in ``/``. A rule fits
    its host and all subdomains where the URL's path starts with the rule's. The longest rule that fits
    wins, and block wins over allow for the same rule. Pages that no rule fits get ``default`` and a
    null rule; a null URL or one without ``://`` has an empty host and path, which no rule fits. Every
    row gets a result of its own, repeated or not, and other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    places = pages.where("host != '' and contains(path, '/')").select("host", "path").distinct()
    asked = places.withColumn("suffix", F.explode(hosts)).withColumn("asked", F.explode(F.transform(paths, lambda p: F.concat("suffix", p))))
    asked = asked.select("host", "path", _digest(F.col("asked")).alias("digest"))
    known = rules.select("verdict", F.concat(F.lower("host"), "path").alias("rule")).withColumn("known", _digest(F.col("rule")))
    fits = asked.withColumn("short", F.substring("digest", 1, 8)).join(known.withColumn("short", F.substring("known", 1, 8)), "short").where("digest = known")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
