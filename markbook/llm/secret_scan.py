"""Secrets in versioned texts, scanned once per distinct text and rule version.

A ledger in shared storage holds one row for each content address (SHA-256 of
the text) and rule version that was ever scanned, with the spans found. A run
scans only pairs that the ledger lacks, adds them, and joins the findings back
to every path that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import documents, stored
from markbook.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, at_least=8)
# An unbroken run is one match, so its least length can stand in the pattern.
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", r"[0-9a-f]{32,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY, WEB_TOKEN)

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,end:int>>"
NO_SPANS = "cast(array() as array<struct<start:int,end:int>>)"


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their lengths give every position.
    """
    pattern = F.lit(rule.pattern)
    gaps, hits = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, 0)
    held = F.regexp_extract_all(text, pattern, rule.group)
    matches = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(hits, F.length).alias("hit"),
                           F.transform(held, F.length).alias("held"))
    start = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + F.coalesce(m["hit"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["held"] >= rule.at_least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(matches, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.expr(NO_SPANS))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan every text of ``versions`` (text, blob) under every rule version the ledger lacks for it."""
    spark = versions.sparkSession
    names = [rule.name for rule in rules]
    known = _read_ledger(spark, ledger).filter(F.col("rule").isin(names)).groupBy("blob").agg(
        F.collect_set("rule").alias("known"))
    # Copies collapse within each task before the shuffle, so a text met everywhere makes no task large.
    todo = (versions.groupBy("blob").agg(F.any_value("text").alias("text")).join(known, "blob", "left")
            .filter(F.coalesce(F.size("known"), F.lit(0)) < len(names)))
    known_rules = F.coalesce("known", F.array().cast("array<string>"))
    findings = F.array(*[
        F.when(~F.array_contains(known_rules, rule.name),
               F.struct(F.lit(rule.name).alias("rule"), find_spans(F.col("text"), rule).alias("spans")))
        for rule in rules])
    (todo.select("blob", F.explode(findings).alias("found")).filter("found is not null")
     .select("blob", "found.rule", "found.spans").write.mode("append").parquet(ledger))


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets, scanning only texts and rules that the ledger lacks.

    Returns one row per input row: doc_id, blob (SHA-256 of the text) and
    findings, an array of (start, place, kind, end) in order of start and then
    of the rules. A null text counts as empty. Repeated rows and rows without a
    doc_id are scanned like others. Other columns are ignored; an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    versions = docs.select(F.col("doc_id").alias("path"), text.alias("text")).withColumn("blob", F.sha2("text", 256))
    update_ledger(versions, ledger, rules)
    place = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.name, i)])
    kind = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.kind)])
    held = _read_ledger(docs.sparkSession, ledger).filter(
        F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0)).dropDuplicates(["blob", "rule"])
    findings = held.select("blob", F.explode("spans").alias("span"), place[F.col("rule")].alias("place"),
                           kind[F.col("rule")].alias("kind")).groupBy("blob").agg(F.array_sort(F.collect_list(
                               F.struct("span.start", "place", "kind", "span.end"))).alias("findings"))
    return (versions.select(F.col("path").alias("doc_id"), "blob")
            .join(stored(findings, "secret-findings"), "blob", "left"))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Every document's secret spans and counts per kind, from a ledger that this run starts."""
    found = scan_secrets(documents(spark, path), scratch_path(spark, "secret-ledger"))
    findings = F.coalesce("findings", F.expr("cast(array() as array<struct<start:int,place:int,kind:string,end:int>>)"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rule: Rule) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    base = F.filter("findings", lambda s: s["place"] < len(BASE_RULES))
    return found.withColumn("findings", findings).select(
        "doc_id", *[count(rule) for rule in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"))
