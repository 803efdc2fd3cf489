"""Joins that stay even when a key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpointed

#: No more than this many keys can each hold a 10,000th of the rows, so their
#: facts are small enough to broadcast whatever the size of the input.
MOST_COMMON = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, weight: str, how: str = "left") -> DataFrame:
    """Join ``facts``, one row for each ``key``, to ``rows``.

    ``weight`` is the number of ``rows`` that have the key.  Facts of common
    keys are broadcast, so their rows stay where they are; the other keys are
    joined by a shuffle, in which none of them is large.  Common rows take part
    in that shuffle spread at random.  ``key`` must not be null.
    """
    facts = checkpointed(facts)  # read three times
    names = [c for c in facts.columns if c not in (key, weight)]
    total = facts.agg(F.sum(weight)).first()[0] or 0
    limit = -(-total // MOST_COMMON)
    value = F.struct(*names)
    common = facts.where(F.col(weight) >= limit).select(key, value.alias("_common"))
    others = facts.where(F.col(weight) < limit).select(key, F.lit(0).alias("_spread"), value.alias("_other"))
    joined = (rows.join(F.broadcast(common), key, "left")
              .withColumn("_spread", F.when(F.col("_common").isNull(), 0).otherwise(
                  1 + F.floor(F.rand(1) * 1_000_000).cast("int")))
              .join(others, [key, "_spread"], "left")
              .withColumn("_fact", F.coalesce("_common", "_other")))
    if how == "inner":
        joined = joined.where(F.col("_fact").isNotNull())
    return joined.select(*rows.columns, *(F.col(f"_fact.{n}").alias(n) for n in names))
