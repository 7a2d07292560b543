"""Allow and block rules for URLs, looked up by hash prefix.

A URL is expanded into its host suffixes combined with its path prefixes.  The digests of
these expressions meet the digests of the rules on their first four bytes in an equi-join;
full digests then decide, and the longest matching rule gives the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import shared_dir

#: (host, path, verdict): the rules of the crawl.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    after = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    return F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule, verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the URL's path
    starts with the rule's path; an empty host fits every host.  The longest rule wins, then the one with the
    longer host; of repeated rules with different verdicts the alphabetically last wins, so ``block``
    beats ``allow``.  Rules with a null field are ignored.  Without a fitting rule, ``rule`` is
    null and the verdict is ``otherwise``.  A ``judged`` column that pages has is replaced.
    """
    shared_dir(pages.sparkSession)
    labels = F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", r"\.")))
    listed = (rules.dropna(subset=["host", "path", "verdict"])
              .select(F.sha2(F.concat("host", "path"), 256).alias("rule_digest"), F.concat("host", "path").alias("rule"),
                      F.length("host").alias("rule_host"), "verdict", labels.alias("labels"), F.length("path").alias("length")))
    # How many labels and path characters rules have: a few kinds, however many the rules.
    kinds = [(r.labels, r.length) for r in listed.select("labels", "length").distinct().collect()]
    host, path = url_parts(F.col(url))
    parts = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    expressions = [F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)) for n, m in kinds]
    sought = (parts.select("judged.host", "judged.path").distinct()
              .withColumn("digest", F.explode(F.array_distinct(F.transform(
                  F.array(*expressions) if expressions else F.array().cast("array<string>"), lambda e: F.sha2(e, 256))))))
    first = lambda digest: F.substring(digest, 1, 8)
    fitting = (sought.withColumn("prefix", first(F.col("digest")))
               .join(listed.withColumn("prefix", first(F.col("rule_digest"))), "prefix")
               .where("digest = rule_digest"))
    best = (fitting.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule_host", "verdict", "rule")).alias("best"))
            .select(F.col("host").alias("h"), F.col("path").alias("p"), "best.rule", "best.verdict")
            .checkpoint())  # read anew, so that a URL with very many pages can be split in the join below
    found = parts.join(best, (F.col("judged.host") == F.col("h")) & (F.col("judged.path") == F.col("p")), "left")
    judged = F.struct("judged.host", "judged.path", best["rule"], F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict"))
    return found.select(*(parts[c] for c in pages.columns if c != "judged"), judged.alias("judged"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the crawl rule that fits its URL, and the verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "judged.*")
