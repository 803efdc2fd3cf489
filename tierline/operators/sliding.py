"""Totals of sliding windows by change points.

A day's count changes a window's total twice: it enters on its own day and leaves
``days`` later.  Running sums over these changes give each total with the span of
as-of dates for which it holds, so no daily row is copied to every window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.config import TIER_FRACTIONS
from tierline.operators.percentiles import exact_cuts


def running_spans(df: DataFrame, keys: list[str], value: str, enters: Column, leaves: Column,
                  last: dt.date) -> DataFrame:
    """``keys``, ``value``, ``since``, ``until``: sums of ``value`` and the dates for which they hold.

    Each row counts from the date ``enters`` until the day before ``leaves``.  Values
    are positive; dates without any row in force have no span.
    """
    changes = df.select(*keys, F.inline(F.array(
        F.struct(enters.alias("since"), F.col(value).alias(value)),
        F.struct(leaves.alias("since"), (-F.col(value)).alias(value))))).where(F.col("since") <= last)
    steps = changes.groupBy(*keys, "since").agg(F.sum(value).alias(value)).where(F.col(value) != 0)
    by_date = Window.partitionBy(*keys).orderBy("since")
    return steps.select(
        *keys, F.sum(value).over(by_date).cast("long").alias(value), "since",
        F.coalesce(F.date_sub(F.lead("since").over(by_date), 1), F.lit(last)).alias("until")
    ).where(F.col(value) > 0)


def sliding_totals(visits: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """``user_key, category, total, since, until`` for the as-of dates from ``first`` to ``last``."""
    leaves = F.date_add("event_date", days)
    in_reach = visits.where((F.col("event_date") <= last) & (leaves > F.lit(first)))
    return running_spans(in_reach.withColumnRenamed("count", "total"), ["user_key", "category"], "total",
                         F.greatest("event_date", F.lit(first)), leaves, last)


def each_date(spans: DataFrame) -> DataFrame:
    """One row per as-of date of each span."""
    return spans.withColumn("as_of", F.explode(F.sequence("since", "until"))).drop("since", "until")


def sliding_cuts(totals: DataFrame, last: dt.date, fractions=TIER_FRACTIONS) -> DataFrame:
    """``as_of, category, n_users, cut1..cutK``: exact percentiles of the users' totals on each date.

    Users are counted per total first, again by change points; what is laid out by
    date are these counts, not the users.
    """
    users = running_spans(totals.withColumn("n", F.lit(1)), ["category", "total"], "n",
                          F.col("since"), F.date_add("until", 1), last)
    return exact_cuts(each_date(users), "total", fractions, by=("as_of", "category"), weight="n")
