"""Writers for extracts, score tables, predictions, audiences and manifests.

All writes go through Spark's DataFrameWriter, so they are distributed,
atomic per task (output committer) and safe to rerun:

* date-partitioned tables use dynamic partition overwrite, so a rerun
  replaces exactly the days it covers and leaves other days alone;
* days of the range that produced no rows get an explicit empty partition,
  so a rerun over a now-empty day does not leave stale rows behind;
* a small ``_runs`` table records finished stages so a restarted job can
  resume at the first stage whose output is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import as_date

# Null marker of CSV outputs (keeps nulls apart from empty strings).
CSV_NULL = "\\N"

# Stage name that makes earlier records of a day void: a run began anew.
STARTED = "started"

RUNS_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("finished_at", T.TimestampType()),
])


def days_in(start, end) -> list[dt.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def write_date_partitions(df: DataFrame, path: str, start, end,
                          partition_col: str = "event_date", file_format: str = "parquet",
                          present: set | None = None, **options) -> None:
    """Replace the ``[start, end]`` partitions of ``path`` with the rows of ``df``.

    ``df`` must only hold rows of that range.  Days without rows are written
    as empty partitions.  A one-day range is written straight into its day
    folder; a longer range uses dynamic partition overwrite, then fills the
    days absent from ``present`` (computed when not given).
    """
    spark = df.sparkSession
    start, end = as_date(start), as_date(end)
    if present is None and start != end:
        # from the rows themselves: what lies in the folder may be of an earlier run
        present = {r[0] for r in df.select(partition_col).distinct().collect()}
    data_cols = [f.name for f in df.schema.fields if f.name != partition_col]
    # Rows of a user sit together in each file: better compression, and
    # readers filtering on the user key skip row groups.
    if "user_key" in data_cols:
        df = df.sortWithinPartitions("user_key")
    if start == end:
        (df.select(*data_cols).write.mode("overwrite").format(file_format).options(**options)
         .save(f"{path}/{partition_col}={start.isoformat()}"))
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(file_format).options(**options).save(path))
    empty = spark.createDataFrame([], T.StructType(
        [f for f in df.schema.fields if f.name != partition_col])).coalesce(1)
    for day in days_in(start, end):
        if day not in present:
            (empty.write.mode("overwrite").format(file_format).options(**options)
             .save(f"{path}/{partition_col}={day.isoformat()}"))


def write_table(df: DataFrame, path: str, file_format: str = "parquet", **options) -> None:
    """Overwrite a whole table folder."""
    df.write.mode("overwrite").format(file_format).options(**options).save(path)


def write_csv(df: DataFrame, path: str, header: bool = True, compression: str = "gzip",
              sep: str = ",", shards: int | None = None) -> None:
    """Gzip CSV with an explicit header, for interchange with other tools.

    Nulls are written as ``\\N`` so that empty strings survive a round trip.
    ``shards`` fixes the number of files (a round-robin repartition).
    """
    if shards:
        df = df.repartition(shards)
    (df.write.mode("overwrite").option("header", str(header).lower())
     .option("nullValue", CSV_NULL)
     .option("compression", compression).option("sep", sep).csv(path))


def mark_done(spark: SparkSession, runs_path: str, job: str, stage: str, *days) -> None:
    """Record a finished stage of a job for one or more days (one small file)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(job, stage, as_date(d), now) for d in days]
    if rows:
        spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the folder ``path`` has ended well."""
    return path_exists(spark, f"{path}/_SUCCESS")


def done_stages(spark: SparkSession, runs_path: str, job: str) -> set[tuple[str, dt.date]]:
    """``(stage, day)`` pairs finished for ``job`` since its last ``STARTED`` record of the day."""
    if not path_exists(spark, runs_path):
        return set()
    rows = (spark.read.schema(RUNS_SCHEMA).parquet(runs_path).where(F.col("job") == job)
            .groupBy("stage", "day").agg(F.max("finished_at").alias("at")).collect())
    started = {r["day"]: r["at"] for r in rows if r["stage"] == STARTED}
    return {(r["stage"], r["day"]) for r in rows
            if r["stage"] != STARTED and (r["day"] not in started or r["at"] > started[r["day"]])}


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType,
                     header: bool = True, sep: str = ",") -> DataFrame:
    """Read a CSV extract (gzip or plain) with an explicit schema.

    A path that does not exist gives an empty frame with the schema (a day
    that was never collected); any other read error is raised.
    """
    from pyspark.errors import AnalysisException
    try:
        return (spark.read.schema(schema).option("header", str(header).lower())
                .option("nullValue", CSV_NULL).option("sep", sep).csv(path))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
