"""URL filter: allow and block rules looked up by the hashes of a URL's host and path expressions.

A rule names a host and the beginning of a path. It fits that host and all its subdomains. Each URL
is expanded into the expressions that could be rules: ends of its host joined with beginnings of its
path. Rules are found by an equi-join on a short prefix of the expression's hash, so a list of any
length is joined on narrow keys; the full digest then confirms a hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import read_table

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, beginning of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between '://' and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) by digest; of rules for one expression, 'block' is kept."""
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    path = F.coalesce("path", F.lit(""))
    named = rules.where(F.col("verdict").isNotNull()).select(
        F.concat(host, path).alias("rule"), _labels(host).alias("labels"), F.length(path).alias("chars"), "verdict"
    )
    digest = F.sha2(F.col("rule"), 256)
    return (
        named.groupBy("rule", "labels", "chars")
        .agg(F.max("verdict").alias("verdict"))
        .withColumns({"digest": digest, "short": F.substring(digest, 1, PREFIX_DIGITS)})
    )


def expressions(host: Column, path: Column, shapes: Column) -> Column:
    """The URL's expressions in the given shapes (labels of the host, characters of the path).

    Only shapes that some rule has are made, so long hosts and paths cost no more than short ones.
    """
    fitting = F.filter(shapes, lambda s: (s["labels"] <= _labels(host)) & (s["chars"] <= F.length(path)))
    end_of_host = lambda s: F.call_function("substring_index", host, F.lit("."), -s["labels"])
    return F.transform(fitting, lambda s: F.concat(end_of_host(s), F.substring(path, F.lit(1), s["chars"])))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on the URL of each page.

    ``rules`` has a host, the beginning of a path and a verdict ('allow' or 'block'); of the rules
    that fit a URL the longest wins, and of equally long ones that with the longer host. Returns one
    row per input row: page_id, host, path, rule (null where none fits) and verdict (``default``
    where none fits). A URL that is null or has no '://' has an empty host and path. Repeated rows
    each get their verdict; without rules every page gets the default.
    """
    table = rule_table(rules)
    # One row whatever the number of rules: host ends and path beginnings have few lengths.
    shape = F.struct("labels", "chars")
    shapes = table.agg(F.collect_set(shape).alias("shapes"))
    urls = (
        pages.select("page_id", F.col("url").cast("string").alias("url"))
        .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .join(F.broadcast(shapes))
    )
    # A row without an expression stands for the page itself: it survives the join and is counted. It
    # has a key of its own, so that these rows spread over all tasks.
    keys = F.concat(F.array(F.lit(None).cast("string")), expressions(F.col("host"), F.col("path"), F.col("shapes")))
    digest = F.sha2(F.col("expression"), 256)
    short = F.coalesce(F.substring(digest, 1, PREFIX_DIGITS), F.concat(F.lit("page "), "page_id"), F.lit("page"))
    asked = urls.select("page_id", "host", "path", F.explode(keys).alias("expression")).select(
        "page_id", "host", "path", digest.alias("asked"), short.alias("short")
    )
    hits = asked.join(table, "short", "left")
    order = F.struct(F.length("rule").alias("length"), "labels", "rule", "verdict")
    best = F.max(F.when(F.col("asked") == F.col("digest"), order)).alias("best")
    judged = hits.groupBy("page_id", "host", "path").agg(best, F.count_if(F.col("asked").isNull()).alias("copies"))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
