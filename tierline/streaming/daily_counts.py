"""Streaming collection: daily extracts maintained as log rows arrive.

Log rows can arrive days after the day they are filed under, in any order,
and the tier model needs whole-population cuts, so the streams keep only
additive, per-day partial aggregates and leave everything population-wide to
batch steps over those partials:

* each micro-batch is aggregated on its own (a plain batch DataFrame inside
  ``foreachBatch``) and written to ``partials/<stream>/batch_id=<n>/`` with
  overwrite, so a batch replayed after a failure replaces its own output and
  is counted exactly once; the checkpoint makes a restart continue after the
  last committed batch;
* a day is complete once the newest ``event_date`` seen is ``lateness_days``
  past it; complete days are compacted once into the regular extract layout
  (``extracts/<name>/event_date=<d>/``);
* the current value of an extract is the sum (or distinct union) of all
  partials, which equals the batch extract over every row received so far.

No state store grows with the number of users, and no row is dropped as late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.config import CATEGORIES
from tierline.operators import extracts as X
from tierline.sources.sinks import days_in, done_stages, mark_done, write_date_partitions
from tierline.sources.tables import SCHEMAS, table_path

LATENESS_DAYS = 2

# Stream name -> extracts it produces.
CLICK_EXTRACTS = CATEGORIES + ("payment", "histogram")


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream (the table's file(s) under ``root``)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob keeps the source to this table's file(s) inside a shared folder.
    path = table_path(root, name)
    return reader.parquet(path[:-len(".parquet")] + "[.]parquet")


def read_stream_dir(spark: SparkSession, path: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder that receives new Parquet files of one raw table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_partials(stream: str, batch: DataFrame, rules: DataFrame, hw_codes: DataFrame):
    """Partial aggregate of one micro-batch of a raw log."""
    if stream == "click_log":
        return X.click_extracts_long(batch, rules)
    if stream == "demography":
        return X.demography_snapshot(batch)
    if stream == "device_metrics":
        return X.user_devices(batch, hw_codes)
    if stream == "region_log":
        return X.pseudonymize(batch).where(F.size("regions") >= 2).select(
            "user_key", "event_date", "regions").distinct()
    raise ValueError(stream)


class PartialStore:
    """Per-batch partial aggregates of the log streams under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def partial_path(self, stream: str) -> str:
        return f"{self.base}/partials/{stream}"

    def write_batch(self, stream: str, df: DataFrame, batch_id: int) -> None:
        (df.write.mode("overwrite")
         .parquet(f"{self.partial_path(stream)}/batch_id={batch_id}"))

    def read(self, stream: str, schema) -> DataFrame:
        path = self.partial_path(stream)
        # Creating the folder with an empty append makes the first read valid.
        self.spark.createDataFrame([], schema).write.mode("append").parquet(
            f"{path}/batch_id=-1")
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.select(*schema.fieldNames())

    # ------------------------------------------------------------ current extracts

    @staticmethod
    def by_user(partials: DataFrame) -> DataFrame:
        """Partials with each user's rows in one partition, so that merges and later sums shuffle little."""
        return partials.repartition("user_key")

    def click_partials(self) -> DataFrame:
        from pyspark.sql import types as T
        schema = T.StructType([
            T.StructField("extract_name", T.StringType()), T.StructField("user_key", T.LongType()),
            T.StructField("event_date", T.DateType()), T.StructField("hour", T.IntegerType()),
            T.StructField("count", T.LongType())])
        return self.read("click_log", schema)

    def click_long(self) -> DataFrame:
        return (self.by_user(self.click_partials())
                .groupBy("extract_name", "user_key", "event_date", "hour")
                .agg(F.sum("count").cast("long").alias("count")))

    def demography(self) -> DataFrame:
        from tierline.plans.inputs import EXTRACT_SCHEMAS
        return self.by_user(self.read("demography", EXTRACT_SCHEMAS["demography"])).distinct()

    def hardware(self) -> DataFrame:
        from tierline.plans.inputs import EXTRACT_SCHEMAS
        return self.by_user(self.read("device_metrics", EXTRACT_SCHEMAS["hardware"])).distinct()

    def location(self) -> DataFrame:
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("user_key", T.LongType()),
                               T.StructField("event_date", T.DateType()),
                               T.StructField("regions", T.ArrayType(T.LongType()))])
        paths = self.by_user(self.read("region_log", schema)).distinct()
        location = F.element_at("regions", -2)
        return paths.select("user_key", "event_date", location.alias("location"),
                            F.substring(location.cast("string"), 2, 3).alias("province"))

    def extracts(self, store: bool = False):
        """Current extracts; ``store`` sums the click partials once for many readers."""
        from tierline.plans.inputs import Extracts, split_click_extracts
        from tierline.session import stored
        long = self.click_long()
        cats, pay, hist = split_click_extracts(
            stored(long, "click-extracts", "extract_name", "event_date") if store else long)
        return Extracts(demography=self.demography(), hardware=self.hardware(),
                        location=self.location(), category_visits=cats, payment=pay,
                        histogram=hist)

    def newest_day(self, stream: str = "click_log") -> dt.date | None:
        """Newest ``event_date`` received on a stream (one aggregate row)."""
        if stream == "click_log":
            df = self.click_long()
        else:
            df = {"demography": self.demography, "device_metrics": self.hardware,
                  "region_log": self.location}[stream]()
        return df.agg(F.max("event_date")).collect()[0][0]


def start_stream(spark: SparkSession, stream: str, source: DataFrame, store: PartialStore,
                 rules: DataFrame, hw_codes: DataFrame, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 on_batch=None) -> StreamingQuery:
    """Start one log stream writing per-batch partials (exactly once per batch id)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(stream, batch_partials(stream, batch, rules, hw_codes), batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finalize_complete_days(store: PartialStore, extracts_dir: str,
                           lateness_days: int = LATENESS_DAYS,
                           names=CLICK_EXTRACTS) -> list[dt.date]:
    """Write the click extracts of days that can no longer receive rows, once each."""
    from tierline.session import checkpointed
    spark = store.spark
    # Summed once and checkpointed: eight extract writes read it.
    long = checkpointed(store.click_long())
    # One small aggregate: which (extract, day) pairs exist.
    pairs = long.groupBy("extract_name", "event_date").count().collect()
    if not pairs:
        return []
    newest = max(r.event_date for r in pairs)
    oldest = min(r.event_date for r in pairs)
    through = newest - dt.timedelta(days=lateness_days + 1)
    runs = f"{store.base}/_runs"
    done = {d for s, d in done_stages(spark, runs, "stream_extracts") if s == "finalized"}
    todo = [d for d in days_in(oldest, through) if d not in done] if oldest <= through else []
    if not todo:
        return []
    part = long.where(F.col("event_date").between(F.lit(todo[0]), F.lit(todo[-1])))
    from tierline.plans.inputs import split_click_extracts
    cats, pay, hist = split_click_extracts(part)
    frames = {c: cats.where(F.col("category") == c).select("user_key", "count", "event_date")
              for c in CATEGORIES}
    frames["payment"] = pay.select("user_key", "count", "event_date")
    frames["histogram"] = hist.select("user_key", "hour", "count", "event_date")
    for name in names:
        present = {r.event_date for r in pairs if r.extract_name == name}
        write_date_partitions(frames[name], f"{extracts_dir}/{name}", todo[0], todo[-1],
                              present=present)
    mark_done(spark, runs, "stream_extracts", "finalized", *todo)
    return todo


def run_click_stream(spark: SparkSession, source: DataFrame, rules: DataFrame,
                     hw_codes: DataFrame, base: str) -> PartialStore:
    """Consume all available click rows, then compact the days that are complete."""
    store = PartialStore(spark, base)
    q = start_stream(spark, "click_log", source, store, rules, hw_codes,
                     f"{store.base}/checkpoints/click_log")
    q.awaitTermination()
    finalize_complete_days(store, f"{store.base}/extracts")
    return store


def click_extracts_result(store: PartialStore) -> DataFrame:
    """Current long-form click extracts: ``extract_name, user_key, event_date, hour, count``."""
    return store.click_long().select("extract_name", "user_key", "event_date", "hour", "count")
