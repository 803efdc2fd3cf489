"""Exact and approximate percentile cuts.

``exact_cuts`` uses Spark's ``percentile`` aggregate: exact, with linear
interpolation at position ``q * (n - 1)``.  It keeps one counter per distinct
value per group and merges partial maps across tasks, so it is cheap for the
discrete values it is used on (visit counts, sums of a few discrete scores),
whatever the number of users.

``exact_cuts_by_rank`` computes the same numbers for continuous values, where
the number of distinct values grows with the data: values are counted per
distinct value, cumulative counts are found with a range-bucketed two-level
prefix sum (a per-bucket window plus a small offsets table), and only the
values at the needed ranks are kept.  No group or value list is ever held by
one task.

``approx_cuts`` uses ``percentile_approx`` (Greenwald-Khanna sketch) whose
answer is an actual input value within a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.config import TIER_FRACTIONS


def exact_cuts(df: DataFrame, value: str, fractions=TIER_FRACTIONS, by=(),
               prefix: str = "cut", n_col: str | None = "n_users", weight: str | None = None) -> DataFrame:
    """One row per group: ``n_users`` and ``cut1..cutK`` exact interpolated percentiles.

    A row stands for as many equal values as the column ``weight`` says, or for one.
    """
    n = F.col(weight) if weight else F.lit(1)
    pct = F.percentile(F.col(value).cast("double"), [float(q) for q in fractions], n)
    aggs = [pct.alias("_p")]
    if n_col:
        aggs.append((F.sum(n) if weight else F.count(n)).alias(n_col))
    out = df.groupBy(*by).agg(*aggs)
    return out.select(*by, *([n_col] if n_col else []),
                      *[F.col("_p")[i].alias(f"{prefix}{i + 1}") for i in range(len(fractions))])


def approx_cuts(df: DataFrame, value: str, fractions=TIER_FRACTIONS, by=(),
                accuracy: int = 10_000, prefix: str = "cut",
                n_col: str | None = "n_users") -> DataFrame:
    """Approximate percentiles: each cut is an input value within rank error n / accuracy."""
    pct = F.percentile_approx(F.col(value).cast("double"), [float(q) for q in fractions],
                              accuracy)
    aggs = [pct.alias("_p")]
    if n_col:
        aggs.append(F.count(F.lit(1)).alias(n_col))
    out = df.groupBy(*by).agg(*aggs)
    return out.select(*by, *([n_col] if n_col else []),
                      *[F.col("_p")[i].alias(f"{prefix}{i + 1}") for i in range(len(fractions))])


def exact_cuts_by_rank(df: DataFrame, value: str, fractions, buckets: int = 256,
                       prefix: str = "cut", n_col: str = "n") -> DataFrame:
    """Exact interpolated percentiles of a continuous column over the whole frame.

    Returns one row: ``n`` and ``cut1..cutK`` (nulls when there is no value).
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # Range buckets from a sketch: bucket sizes are balanced, their exact
    # counts come from the data, so the sketch error never reaches the result.
    edges = vals.agg(F.percentile_approx("v", [i / buckets for i in range(1, buckets)],
                                         1000).alias("edges"))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    bucketed = counts.crossJoin(F.broadcast(edges)).select(
        "v", "c", F.size(F.filter("edges", lambda e: e < F.col("v"))).alias("b"))
    per_bucket = bucketed.groupBy("b").agg(F.sum("c").alias("bc"))
    offsets = per_bucket.select(
        "b", (F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
              ).alias("off"),
        F.sum("bc").over(Window.partitionBy(F.lit(1))).alias("total"))
    # At most ``buckets`` rows by construction.
    ranked = bucketed.join(F.broadcast(offsets), "b").select(
        "v", "total",
        (F.coalesce(F.col("off"), F.lit(0))
         + F.sum("c").over(Window.partitionBy("b").orderBy("v")
                           .rowsBetween(Window.unboundedPreceding, 0))).alias("cum"),
        "c")
    # Value at 0-based rank r is the one with cum - c <= r < cum.
    picks = []
    for i, q in enumerate(fractions):
        h = F.lit(float(q)) * (F.col("total") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("total") - 1)
        picks.append((i, h, lo, hi))
    rows = ranked
    for i, h, lo, hi in picks:
        first_rank = F.col("cum") - F.col("c")
        rows = rows.withColumn(
            f"_lo{i}", F.when((first_rank <= lo) & (lo < F.col("cum")), F.col("v")))
        rows = rows.withColumn(
            f"_hi{i}", F.when((first_rank <= hi) & (hi < F.col("cum")), F.col("v")))
        rows = rows.withColumn(f"_h{i}", h)
    aggs = [F.max("total").alias(n_col)]
    for i, *_ in picks:
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"),
                 F.max(f"_h{i}").alias(f"_h{i}")]
    one = rows.agg(*aggs)
    out = [F.coalesce(F.col(n_col), F.lit(0)).cast("long").alias(n_col)]
    for i, *_ in picks:
        frac = F.col(f"_h{i}") - F.floor(F.col(f"_h{i}"))
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                   .alias(f"{prefix}{i + 1}"))
    return one.select(*out)
