"""Erasing users from everything that was stored about them.

A deletion request names user keys.  ``erase_users`` takes them out of the daily
extracts, score tables, predictions, audiences, per-user place tables and the partial
counts of streams.  Folders that hold none of them are left alone.

No folder is ever replaced from itself.  The rows that stay are first copied, the copy is
recorded, and only then is the folder overwritten from it; a later run finishes recorded
copies first.  So a stop at any point loses nobody's rows.  Don't let other jobs write
between a stop and the run that finishes it.

Predictions and audiences carry browser ids, which several users can share.  Such an id
keeps as many rows as users with it remain in the day's score table.  Without that table
all its rows go.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import default_campaigns
from tierline.plans.daily import PREDICTION_SCHEMA
from tierline.plans.inputs import EXTRACT_NAMES
from tierline.sources.sinks import CSV_NULL, is_complete, path_exists, read_csv_extract, write_csv, write_table
from tierline.sources.tables import as_date

LOG = logging.getLogger("tierline")

#: Tables besides extracts and scores whose rows carry a user key, as patterns below the output folder.
KEYED_PARQUET = ("geocoded_scores", "streams/*/partials/*/batch_id=*", "scores/as_of=*", "settings-*/scores/as_of=*")
KEYED_CSV = ("user_places", "geocode_review")
_COPY_SCHEMA = "copy STRING, path STRING, kind STRING, days ARRAY<DATE>, finished BOOLEAN"


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Existing folders that match a pattern, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [] if f.isDirectory())


@dataclass
class _Copy:
    """The rows that stay in a folder, ready to replace its content."""

    copy: str
    path: str
    kind: str  # days, parquet, csv or text; request: a list of users, which replaces nothing
    days: list[dt.date]

    def publish(self, spark: SparkSession) -> None:
        if self.kind == "request":
            return
        rows = spark.read.parquet(self.copy)
        if self.kind == "days":
            (rows.sortWithinPartitions("user_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date").parquet(self.path))
            there = {r[0] for r in rows.select("event_date").distinct().collect()}
            for day in set(self.days) - there:  # nobody is left
                write_table(rows.drop("event_date").limit(0), f"{self.path}/event_date={day}")
        elif self.kind == "parquet":
            write_table(rows, self.path)
        elif self.kind == "csv":
            write_csv(rows, self.path)
        else:
            rows.write.mode("overwrite").option("compression", "gzip").text(self.path)


class Replacer:
    """Replaces the content of folders by way of recorded copies under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base, self.log = spark, base, f"{base}/_erasures/copies"

    def _record(self, c: _Copy, finished: bool) -> None:
        (self.spark.createDataFrame([(c.copy, c.path, c.kind, c.days, finished)], _COPY_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log))

    def _finish(self, c: _Copy) -> None:
        c.publish(self.spark)
        self._record(c, True)
        # the copy itself must not keep anybody's rows
        write_table(self.spark.createDataFrame([], "user_key LONG"), c.copy)

    def recover(self) -> int:
        """Finish what an interrupted run has copied but not put in place."""
        if not path_exists(self.spark, self.log):
            return 0
        rows = (self.spark.read.schema(_COPY_SCHEMA).parquet(self.log).groupBy("copy", "path", "kind", "days")
                .agg(F.max("finished").alias("finished")).where("not finished").collect())
        for r in rows:
            self._finish(_Copy(r["copy"], r["path"], r["kind"], r["days"]))
        return len(rows)

    def _copied(self, rows: DataFrame, path: str, kind: str, days=()) -> _Copy:
        c = _Copy(f"{self.base}/_erasures/{uuid.uuid4().hex}", path, kind, sorted(days))
        rows.write.parquet(c.copy)
        self._record(c, False)
        return c

    def replace(self, rows: DataFrame, path: str, kind: str, days=()) -> None:
        """Make ``rows``, which may be read from ``path``, its new content (with ``days``: of these partitions)."""
        self._finish(self._copied(rows, path, kind, days))

    @contextmanager
    def request(self, users: DataFrame) -> Iterator[DataFrame]:
        """``users`` as they are now, whatever the run changes; forgotten once it has ended."""
        c = self._copied(users, "", "request")
        yield self.spark.read.parquet(c.copy)
        self._finish(c)


def _flagged(rows: DataFrame, users: DataFrame, key: Column | None = None) -> DataFrame:
    """``rows`` with ``_erased``: whether the row's user is to be erased."""
    marked = users.select(F.col("user_key").alias("_key"), F.lit(True).alias("_erased"))
    on = (F.col("user_key").cast("long") if key is None else key) == F.col("_key")
    return rows.join(marked, on, "left").drop("_key").withColumn("_erased", F.coalesce("_erased", F.lit(False)))


def _erase_extracts(spark: SparkSession, store: str, users: DataFrame, first, last, replacer: Replacer) -> DataFrame:
    """Erase ``users`` from the extracts of a range of days; returns what each day lost and kept."""
    stored, counts = {}, None
    for name in EXTRACT_NAMES:
        if not path_exists(spark, f"{store}/{name}"):
            continue
        rows = spark.read.parquet(f"{store}/{name}").where(F.col("event_date").between(first, last))
        stored[name] = rows
        own = _flagged(rows.select("user_key", "event_date"), users).groupBy("event_date").agg(
            F.count_if("_erased").alias("removed"), F.count_if(~F.col("_erased")).alias("kept"))
        own = own.select(F.lit(name).alias("extract_name"), "event_date", "removed", "kept")
        counts = own if counts is None else counts.unionByName(own)
    found = [] if counts is None else counts.collect()  # a row for each extract and day
    for name, rows in stored.items():
        days = [r["event_date"] for r in found if r["extract_name"] == name and r["removed"]]
        if days:
            kept = rows.where(F.col("event_date").isin(days)).join(users, "user_key", "left_anti")
            replacer.replace(kept.select(rows.columns), f"{store}/{name}", "days", days)
    return spark.createDataFrame([tuple(r) for r in found],
                                 "extract_name STRING, event_date DATE, removed BIGINT, kept BIGINT")


def _erase_keyed(rows: DataFrame, path: str, kind: str, users: DataFrame, replacer: Replacer) -> None:
    """Erase ``users`` from a table with a row or more for each user."""
    flagged = _flagged(rows, users)
    if not flagged.where("_erased").isEmpty():
        replacer.replace(flagged.where("not _erased").select(rows.columns), path, kind)


def _keep_at_most(rows: DataFrame, ids: DataFrame, spare: DataFrame | None) -> DataFrame | None:
    """``rows`` (``browser_id`` and others) with no more equal rows of each of ``ids`` than ``spare`` allows (``n``).

    None if nothing has to go.
    """
    columns = rows.columns
    held = rows.join(ids, "browser_id", "left_semi").groupBy(*columns).agg(F.count("*").alias("_held"))
    if spare is None:
        held = held.withColumn("n", F.lit(0).cast("long"))
    else:
        held = held.join(spare, [c for c in columns if c in spare.columns], "left")
    stay = F.least("_held", F.coalesce("n", F.lit(0)))
    if held.where(stay < F.col("_held")).isEmpty():
        return None
    # equal rows can't be told apart, so those that stay are written anew, ten thousand at a time
    again = (held.withColumn("_stay", stay).where("_stay > 0")
             .withColumn("_from", F.explode(F.expr("sequence(0L, _stay - 1, 10000L)")))
             .withColumn("_copy", F.explode(F.expr("sequence(_from, least(_from + 9999, _stay - 1))"))))
    return rows.join(ids, "browser_id", "left_anti").select(columns).unionByName(again.select(columns))


def _erase_day(spark: SparkSession, base: str, day: str, users: DataFrame, browsers: DataFrame, targets: dict[str, int],
               replacer: Replacer) -> None:
    """Erase ``users`` from the predictions and audiences of a run; its score table must still be there."""
    ids = browsers.join(users, "user_key", "left_semi").select("browser_id").distinct()
    spare = None
    if is_complete(spark, f"{base}/scores/{day}"):
        remaining = spark.read.parquet(f"{base}/scores/{day}").join(users, "user_key", "left_anti")
        spare = remaining.join(browsers, "user_key").groupBy("browser_id", "income").agg(F.count("*").alias("n"))
    path = f"{base}/predictions/{day}"
    if is_complete(spark, path):
        rows = _keep_at_most(read_csv_extract(spark, path, PREDICTION_SCHEMA), ids, spare)
        if rows is not None:
            replacer.replace(rows, path, "csv")
    for folder in _folders(spark, f"{base}/campaigns/{day}/audiences/*"):
        category = F.substring_index("value", " ", -1)  # an id may hold spaces itself
        lines = spark.read.text(folder).select(
            F.expr("left(value, length(value) - length(substring_index(value, ' ', -1)) - 1)").alias("browser_id"),
            category.alias("category"))
        target = targets.get(folder.rsplit("/", 1)[-1])
        own = None if spare is None else (
            (spare if target is None else spare.where(F.col("income") == target))
            .groupBy(F.coalesce("browser_id", F.lit("")).alias("browser_id")).agg(F.sum("n").alias("n")))
        rows = _keep_at_most(lines, ids.select(F.coalesce("browser_id", F.lit("")).alias("browser_id")), own)
        if rows is not None:
            replacer.replace(rows.select(F.concat_ws(" ", "browser_id", "category").alias("value")), folder, "text")


def erase_users(spark: SparkSession, base: str, users: DataFrame, browser_map: DataFrame, first, last,
                campaigns=None) -> DataFrame:
    """Erase ``users`` (``user_key``) from all that jobs have written under ``base``.

    Of the extracts, only days from ``first`` to ``last`` are looked at; everything
    else is searched whole.  Returns for each extract and day that held rows how many
    were ``removed`` and ``kept``.  Keys without stored rows, repeated and null keys
    change nothing.  ``campaigns`` tells which tier each audience was cut from.
    """
    base, first, last = base.rstrip("/"), as_date(first), as_date(last)
    users = users.where(F.col("user_key").isNotNull()).select(F.col("user_key").cast("long").alias("user_key")).distinct()
    replacer = Replacer(spark, base)
    if n := replacer.recover():
        LOG.info("finished %d folders of an interrupted erasure", n)
    targets = {c.name: c.target for c in (default_campaigns() if campaigns is None else campaigns)}
    browsers = browser_map.select(F.col("hash_id").alias("user_key"), F.substring_index("value", "|", 1).alias("browser_id"))

    with replacer.request(users) as users:
        report = _erase_extracts(spark, f"{base}/extracts", users, first, last, replacer)
        # predictions before scores, which say who shares a browser id
        for folder in [base, *_folders(spark, f"{base}/settings-*")]:
            days = {f.rsplit("/", 1)[-1] for kind in ("predictions", "campaigns") for f in _folders(spark, f"{folder}/{kind}/as_of=*")}
            for day in sorted(days):
                _erase_day(spark, folder, day, users, browsers, targets, replacer)
        for pattern in KEYED_PARQUET:
            for path in _folders(spark, f"{base}/{pattern}"):
                rows = spark.read.parquet(path)
                if "user_key" in rows.columns:
                    _erase_keyed(rows, path, "parquet", users, replacer)
        for name in KEYED_CSV:
            if is_complete(spark, f"{base}/{name}"):
                rows = spark.read.option("header", True).option("nullValue", CSV_NULL).csv(f"{base}/{name}")
                _erase_keyed(rows, f"{base}/{name}", "csv", users, replacer)
    return report
