"""Secret scans that read each content once.

Texts are addressed by the SHA-256 of their content.  A ledger keeps what was
found in each content under each version of the rules.  A scan looks only at
contents that the ledger does not have under its rules, adds them, and joins the
findings back to every row that holds the content.  Copies, unchanged documents
and earlier versions are therefore never scanned again, and a scan that was
interrupted goes on where the ledger ends.

Everything is built from Spark's own functions.  A null text counts as empty.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.skew import join_facts


class Rule(NamedTuple):
    """A kind of secret: every leftmost match of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

_SPANS = "array<struct<start: long, rule: int, kind: string, end: long>>"
_LEDGER = f"blob binary, rules string, findings {_SPANS}"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def content_address(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _matches(order: int, rule: Rule) -> Column:
    """One rule's matches in order: length of the text before each, its own, and whether it counts."""
    pattern = F.lit(rule.pattern)
    return F.transform(
        F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                     F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                     F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value")),
        lambda m, at: F.struct(F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), at.alias("at"),
                               F.length(m["gap"]).cast("long").alias("gap"),
                               F.length(m["match"]).cast("long").alias("match"),
                               (F.length(m["value"]) >= rule.least).alias("counts")))


def find_secrets(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``findings`` of each content: places of secrets, sorted by start and rule.

    Matches become rows, and running sums of the lengths before them give their
    places, so the work grows with the number of matches.  Rows stay where their
    content is: ``contents`` is already grouped by ``blob``.
    """
    traces = F.when(F.col("text").rlike("|".join(r.pattern for r in rules)),
                    F.concat(*(_matches(i, r) for i, r in enumerate(rules))))
    matches = contents.select("blob", F.inline_outer(traces))
    end = F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(Window.partitionBy("blob", "rule").orderBy("at"))
    span = F.struct((F.col("end") - F.col("match")).alias("start"), "rule", "kind", "end")
    return (matches.withColumn("end", end).groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.when(F.col("counts"), span))).cast(_SPANS).alias("findings")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and add ``findings`` to them.

    ``versions`` has ``text`` and any other columns, of which ``blob`` and
    ``findings`` would be replaced.  ``findings`` is sorted by start, then by the
    order of the rules; positions are code points, the end exclusive.
    """
    spark = versions.sparkSession
    name = rules_version(rules)
    versions = versions.drop("blob", "findings").withColumn("blob", content_address())
    known = read_ledger(spark, ledger).where(F.col("rules") == name)
    contents = versions.groupBy("blob").agg(F.any_value(F.coalesce("text", F.lit(""))).alias("text"))
    unseen = contents.join(known.select("blob"), "blob", "left_anti")
    # contents without findings are noted too, or they would be scanned again
    (find_secrets(unseen, rules).select("blob", F.lit(name).alias("rules"), "findings")
     .write.mode("append").parquet(ledger))
    found = (read_ledger(spark, ledger).where((F.col("rules") == name) & (F.size("findings") > 0))
             .groupBy("blob").agg(F.any_value("findings").alias("findings")))
    held = versions.groupBy("blob").count()
    joined = join_facts(versions, found.join(held, "blob"), "blob", "count")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(_SPANS)))
