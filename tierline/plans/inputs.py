"""The six daily extracts of a date range, from raw logs or from storage.

``Extracts`` bundles the partial aggregates every scoring job starts from.
``extracts_from_raw`` scans each raw table once for the whole range (the
date filter reaches the Parquet scan); ``extracts_from_store`` reads extracts
written earlier by the collection job, pruning ``event_date`` partitions and
skipping days that were never collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.config import CATEGORIES
from tierline.operators import extracts as X
from tierline.session import checkpointed
from tierline.sources.tables import Tables, as_date, scan_range

EXTRACT_NAMES = ("demography", "hardware", "location") + CATEGORIES + ("payment", "histogram")

EXTRACT_SCHEMAS = {
    "demography": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()), T.StructField("event_date", T.DateType())]),
    "hardware": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("os_name", T.StringType()),
        T.StructField("sys_ram_mb", T.IntegerType()), T.StructField("hw_class", T.StringType()),
        T.StructField("cpu", T.StringType()), T.StructField("screen_width", T.IntegerType()),
        T.StructField("screen_height", T.IntegerType()), T.StructField("event_date", T.DateType())]),
    "location": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("location", T.LongType()),
        T.StructField("province", T.StringType()), T.StructField("event_date", T.DateType())]),
    "category": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("count", T.LongType()),
        T.StructField("event_date", T.DateType())]),
    "payment": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("count", T.LongType()),
        T.StructField("event_date", T.DateType())]),
    "histogram": T.StructType([
        T.StructField("user_key", T.LongType()), T.StructField("hour", T.IntegerType()),
        T.StructField("count", T.LongType()), T.StructField("event_date", T.DateType())]),
}


@dataclass
class Extracts:
    """Daily partial aggregates; every frame carries ``user_key`` and ``event_date``."""

    demography: DataFrame       # gender, age
    hardware: DataFrame         # decoded device tuple
    location: DataFrame         # location, province
    category_visits: DataFrame  # category, count (long form of the six extracts)
    payment: DataFrame          # count
    histogram: DataFrame        # hour, count

    def named(self) -> dict[str, DataFrame]:
        """The eleven extracts under their file names (one per category)."""
        out = {"demography": self.demography.select("user_key", "gender", "age", "event_date"),
               "hardware": self.hardware.select(*X.DEVICE_COLUMNS, "event_date"),
               "location": self.location.select("user_key", "location", "province",
                                                "event_date")}
        for c in CATEGORIES:
            out[c] = self.category_visits.where(F.col("category") == c).select(
                "user_key", "count", "event_date")
        out["payment"] = self.payment.select("user_key", "count", "event_date")
        out["histogram"] = self.histogram.select("user_key", "hour", "count", "event_date")
        return out


def split_click_extracts(long: DataFrame):
    """Category visits, payments and hourly histogram from the long click aggregate."""
    name = F.col("extract_name")
    cats = long.where(name.isin(*CATEGORIES)).select(
        "user_key", "event_date", name.alias("category"), "count")
    pay = long.where(name == "payment").select("user_key", "event_date", "count")
    hist = long.where(name == "histogram").select("user_key", "event_date", "hour", "count")
    return cats, pay, hist


def extracts_from_raw(spark: SparkSession, root: str, start, end) -> Extracts:
    """Extracts of ``[start, end]`` computed straight from the raw logs.

    The click log is scanned once: the eight click extracts come from one
    aggregation (``click_extracts_long``), checkpointed to the shared folder
    because three consumers filter it differently (the optimizer would push
    each filter below the aggregate and scan the log three times).
    """
    t = Tables(spark, root)
    start, end = as_date(start), as_date(end)
    rules = X.clean_rule_lists(t.url_lists)
    long = X.click_extracts_long(scan_range(t.click_log, start, end), rules).transform(checkpointed)
    cats, pay, hist = split_click_extracts(long)
    return Extracts(
        demography=X.demography_snapshot(scan_range(t.demography, start, end)),
        hardware=X.user_devices(scan_range(t.device_metrics, start, end), t.hw_codes),
        location=X.user_regions(scan_range(t.region_log, start, end)),
        category_visits=cats,
        payment=pay,
        histogram=hist,
    )


def _read_extract(spark: SparkSession, store: str, name: str, start, end) -> DataFrame:
    schema = EXTRACT_SCHEMAS["category" if name in CATEGORIES else name]
    df = spark.read.schema(schema).option("basePath", f"{store}/{name}").parquet(f"{store}/{name}")
    return scan_range(df, start, end)


def extracts_from_store(spark: SparkSession, store: str, start, end) -> Extracts:
    """Extracts of ``[start, end]`` read back from ``store/<name>/event_date=...``."""
    start, end = as_date(start), as_date(end)
    cats = None
    for c in CATEGORIES:
        part = _read_extract(spark, store, c, start, end).withColumn("category", F.lit(c))
        cats = part if cats is None else cats.unionByName(part)
    return Extracts(
        demography=_read_extract(spark, store, "demography", start, end),
        hardware=_read_extract(spark, store, "hardware", start, end),
        location=_read_extract(spark, store, "location", start, end),
        category_visits=cats.select("user_key", "event_date", "category", "count"),
        payment=_read_extract(spark, store, "payment", start, end),
        histogram=_read_extract(spark, store, "histogram", start, end),
    )


def window_start(end, days: int) -> dt.date:
    return as_date(end) - dt.timedelta(days=days - 1)
