"""User keys and browser ids.

Users are keyed by a signed 64-bit hash of the raw browser id: XXH64 with
seed 42 over the UTF-8 bytes, which is exactly Spark's ``xxhash64`` of one
string column.  The identity map stores the same hash, so no lookup table is
needed to pseudonymise a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def user_key(user_id: Column) -> Column:
    """Signed XXH64 (seed 42) of the UTF-8 id; pure function of the id."""
    return F.xxhash64(user_id)


def with_user_key(df: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Add ``user_key`` next to the raw id."""
    return df.withColumn("user_key", user_key(F.col(id_col)))


def browser_id(value: Column) -> Column:
    """Text before the first ``|`` of an identity-map value (all of it without one)."""
    return F.substring_index(value, "|", 1)
