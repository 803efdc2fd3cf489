"""Raw input tables: explicit schemas and date-pruned scans.

Every raw table is read with its declared schema, never an inferred one, so a
wrong or missing input fails at read time instead of producing empty scores.
Event tables are filtered on their stored ``event_date`` column; with a table
laid out in ``event_date=...`` folders the filter prunes whole partitions, and
on plain Parquet it is pushed to the scan as a row-group filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "click_log": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("redirect", T.StringType()),
        T.StructField("transition", T.IntegerType()),
    ]),
    "device_metrics": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("sys_ram_mb", T.IntegerType()),
        T.StructField("hw_class", T.LongType()),
        T.StructField("cpu", T.LongType()),
        T.StructField("screen", T.LongType()),
    ]),
    "region_log": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("regions", T.ArrayType(T.LongType())),
    ]),
    "demography": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
    ]),
    "geo_points": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "browser_map": T.StructType([
        T.StructField("hash_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "url_lists": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("entry", T.StringType()),
    ]),
    "hw_codes": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]),
    "cpu_prices": T.StructType([
        T.StructField("cpu_model", T.StringType()),
        T.StructField("n_users", T.LongType()),
        T.StructField("price_vnd", T.LongType()),
    ]),
    "vendor_cpus": T.StructType([
        T.StructField("cpu_model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", T.StringType()),
    ]),
    "model_classes": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("raw_cate", T.IntegerType()),
    ]),
    "districts": T.StructType([
        T.StructField("district_id", T.LongType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("province_id", T.LongType()),
        T.StructField("province_name", T.StringType()),
    ]),
    "position_log": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "admin_areas": T.StructType([
        T.StructField("area_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("ring", T.ArrayType(T.StructType([
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
        ]))),
    ]),
}

EVENT_TABLES = ("click_log", "device_metrics", "region_log", "demography")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_columns(spark: SparkSession, root: str, names=EVENT_TABLES) -> None:
    """Fail if a raw table lacks a declared column, which would otherwise read as null."""
    for name in names:
        missing = set(SCHEMAS[name].names) - set(spark.read.parquet(table_path(root, name)).columns)
        if missing:
            raise ValueError(f"{table_path(root, name)} lacks {', '.join(sorted(missing))}")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_between(column: str, start, end) -> Column:
    """Inclusive date filter written so Parquet can push it to the scan."""
    return (F.col(column) >= F.lit(as_date(start))) & (F.col(column) <= F.lit(as_date(end)))


def scan_day(df: DataFrame, day) -> DataFrame:
    """Rows of one ``event_date``."""
    return df.where(F.col("event_date") == F.lit(as_date(day)))


def scan_range(df: DataFrame, start, end) -> DataFrame:
    """Rows with ``event_date`` in ``[start, end]``, both ends included."""
    return df.where(date_between("event_date", start, end))


def read_lookback(df: DataFrame, end, days: int) -> DataFrame:
    """Rows of the ``days`` days ending on ``end``; missing days are simply absent."""
    end = as_date(end)
    return scan_range(df, end - dt.timedelta(days=days - 1), end)


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).click_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
