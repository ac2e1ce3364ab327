"""Secret scan over the history of a document store, through a ledger of content-addressed blobs.

Every version of every document is addressed by the hash of its content. The ledger records, for
each blob, which version of each rule has scanned it and what was found. A scan therefore reads only
blobs, or blobs under new rule versions, that the ledger lacks, each of them once however many paths
hold it, and findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import read_table, whole_text
from fleetlake.llm.spans import SPANS, listed, match_spans
from fleetlake.session import run_dir
from fleetlake.sources.files import list_names


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value``, if given, must match within a finding, which is dropped otherwise."""

    kind: str
    version: int
    pattern: str
    value: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: A run shorter than a rule's least length can't hold a longer one, so lengths stand in the patterns.
BASE_RULES = (
    Rule("assign", 1, ASSIGNMENT + "[A-Za-z0-9+/_.=-]+", "^" + ASSIGNMENT + "[A-Za-z0-9+/_.=-]{8,}$"),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", 1, "-----BEGIN (?:[A-Z0-9]+ ){0,4}PRIVATE KEY-----"),
    Rule("github", 1, "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", 1, "xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
LEDGER = f"blob string, found map<string,{SPANS}>"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Per blob: ``found``, from the key of each rule version that scanned it to its spans."""
    if not list_names(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scans the blobs of ``versions`` (blob, text) that the ledger lacks, and adds them to it.

    A job that is run again after a failure finds what it had finished in the ledger.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    scans = read_ledger(spark, ledger).select("blob", F.map_keys("found").alias("keys"))
    scanned = scans.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("scanned"))
    blobs = versions.dropDuplicates(["blob"])
    if list_names(spark, ledger):
        blobs = blobs.join(scanned, "blob", "left")
    else:
        blobs = blobs.withColumn("scanned", F.lit(None).cast("array<string>"))
    due = F.array_except(keys, F.coalesce("scanned", F.array().cast("array<string>")))
    blobs = blobs.withColumn("due", due).where(F.size("due") > 0)
    text = F.col("text")
    matches = blobs.select(
        "blob",
        "text",
        "due",
        *[
            F.when(F.array_contains("due", r.key), F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0))).alias(r.kind)
            for r in rules
        ],
    )
    found = F.map_from_arrays(keys, F.array(*[_spans(text, r) for r in rules]))
    kept = F.map_filter(found, lambda key, _: F.array_contains("due", key))
    matches.select("blob", kept.alias("found")).write.mode("append").parquet(ledger)


def _spans(text: Column, rule: Rule) -> Column:
    spans = match_spans(text, F.col(rule.kind), F.lit(rule.pattern))
    return F.filter(spans, lambda s: s["text"].rlike(rule.value)) if rule.value else spans


def secret_scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every document version, scanning what the ledger at ``ledger`` lacks.

    Returns one row per input row: doc_id, blob (the hash of its content) and, for each rule, a column
    of its kind with the spans found: start, end and text. A null text counts as an empty one. Rows
    that repeat, and copies under other ids, share one scan and each get its findings.
    """
    versions = docs.select("doc_id", whole_text(F.col("text")).alias("text")).withColumn("blob", F.sha2("text", 256))
    scan_new_blobs(versions.select("blob", "text"), ledger, rules)
    entries = read_ledger(docs.sparkSession, ledger)
    columns = [F.first(F.col("found")[r.key], ignorenulls=True).alias(r.kind) for r in rules]
    # Blobs without findings, nearly all, need no row: what the join leaves null is an empty list.
    hits = entries.where(F.exists(F.map_values("found"), lambda s: F.size(s) > 0)).groupBy("blob").agg(*columns)
    paths = versions.select("doc_id", "blob").join(hits, "blob", "left")
    return paths.select("doc_id", "blob", *[F.coalesce(r.kind, F.array().cast(SPANS)).alias(r.kind) for r in rules])


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scans every document for secrets, with a ledger of this run's own."""
    found = secret_scan(read_table(spark, folder, "documents"), run_dir(spark, "secret_ledger"))
    base = {r.kind: F.col(r.kind) for r in BASE_RULES}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("bigint").alias(f"n_{kind}") for kind, spans in base.items()],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed({r.kind: F.col(r.kind) for r in RULES}).alias("spans"),
    )
