"""Streaming jobs over the raw logs: extracts, income tiers, geocode cache, rolling affinity.

Each job consumes everything available on its streams (``availableNow``
trigger; run it on a schedule, or pass a processing-time trigger for a
long-running query), then performs the population-wide batch step over the
additive partials.  Checkpoints and run records live under the job's folder,
so a restarted job continues after the last committed micro-batch and never
reprocesses finished days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.config import DEFAULT_DAYS, Scorecard
from tierline.operators import extracts as X
from tierline.operators import geocode as G
from tierline.operators.devices import score_devices
from tierline.plans.daily import rolling_affinity_of
from tierline.plans.scoring import lookups, resolve_identities, score_extracts
from tierline.session import dataset_path, stored
from tierline.sources.sinks import done_stages, mark_done, write_csv, write_table
from tierline.sources.tables import Tables, as_date, scan_range
from tierline.streaming.daily_counts import (LATENESS_DAYS, PartialStore, click_extracts_result,
                                             finalize_complete_days, read_stream, start_stream)

LOG_STREAMS = ("click_log", "device_metrics", "region_log", "demography")


def _base(spark, root, name, out):
    return (out or dataset_path(spark, root, "streams", name)).rstrip("/")


def ingest(spark: SparkSession, root: str, base: str, streams=LOG_STREAMS,
           sources: dict | None = None) -> PartialStore:
    """Run the given log streams until the available input is consumed."""
    t = Tables(spark, root)
    rules = X.clean_rule_lists(t.url_lists)
    store = PartialStore(spark, base)
    for name in streams:
        src = (sources or {}).get(name) or read_stream(spark, root, name)
        q = start_stream(spark, name, src, store, rules, t.hw_codes,
                         f"{base}/checkpoints/{name}")
        q.awaitTermination()
    return store


def stream_daily_extracts(spark: SparkSession, root: str, out: str | None = None,
                          sources: dict | None = None) -> DataFrame:
    """Click extracts maintained from the click stream, in long form.

    Returns one row per category visit, payment and hourly-histogram extract
    row received so far; complete days are also written as daily extracts.
    """
    base = _base(spark, root, "daily_extracts", out)
    store = ingest(spark, root, base, ("click_log",), sources)
    finalize_complete_days(store, f"{base}/extracts")
    return click_extracts_result(store)


def stream_income_tiers(spark: SparkSession, root: str, days: int = DEFAULT_DAYS,
                        out: str | None = None, sources: dict | None = None,
                        card: Scorecard = Scorecard(),
                        lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Income tiers refreshed from the four log streams.

    After ingesting, every completed day (newest event date minus the
    lateness) whose look-back window lies within the received days and that
    was not scored before gets its cuts recomputed, its score table and
    predictions written, and is recorded, so a restart never rescores it.
    The returned rows score the newest day present over all rows received.
    """
    base = _base(spark, root, "income_tiers", out)
    store = ingest(spark, root, base, LOG_STREAMS, sources)
    span = store.click_partials().agg(F.min("event_date").alias("lo"),
                                      F.max("event_date").alias("hi")).collect()[0]
    if span["hi"] is None:
        return spark.createDataFrame([], "user_key BIGINT, total_score DOUBLE, income INT")
    oldest, newest = span["lo"], span["hi"]
    catalog, region_dim = lookups(spark, root, card)
    ex = merged_extracts(store, catalog)
    browser_map = Tables(spark, root).browser_map
    runs = f"{base}/_runs"
    done = {d for s_, d in done_stages(spark, runs, "stream_income_tiers") if s_ == "scored"}
    complete = newest - dt.timedelta(days=lateness_days + 1)
    first = oldest + dt.timedelta(days=days - 1)
    day = first
    while day <= complete:
        if day not in done:
            path = f"{base}/scores/as_of={day.isoformat()}"
            write_table(score_extracts(_window(ex, day, days), day, None, region_dim, card),
                        path)
            preds = resolve_identities(spark.read.parquet(path), browser_map)
            write_csv(preds.select("browser_id", "income"),
                      f"{base}/predictions/as_of={day.isoformat()}")
            mark_done(spark, runs, "stream_income_tiers", "scored", day)
        day += dt.timedelta(days=1)
    latest = score_extracts(_window(ex, newest, days), newest, None, region_dim, card)
    return latest.select("user_key", "total_score", "income")


def merged_extracts(store: PartialStore, catalog: DataFrame):
    """Current extracts for many windows: partials are merged, and devices scored, once for all of them."""
    ex = store.extracts(store=True)
    devices = (score_devices(ex.hardware, catalog).groupBy("user_key", "event_date")
               .agg(F.max("device_score").alias("device_score")))
    return replace(ex, hardware=stored(devices, "device-scores", "event_date"),
                   location=stored(ex.location, "locations", "event_date"),
                   demography=stored(ex.demography, "demography", "event_date"))


def _window(ex, end: dt.date, days: int):
    from tierline.plans.inputs import Extracts, window_start
    start = window_start(end, days)
    return Extracts(**{k: scan_range(getattr(ex, k), start, end) for k in (
        "demography", "hardware", "location", "category_visits", "payment", "histogram")})


CACHE_SCHEMA = T.StructType([T.StructField("lat", T.DoubleType()),
                             T.StructField("lon", T.DoubleType()),
                             T.StructField("address", T.StringType())])


def stream_geocode_cache(spark: SparkSession, root: str, out: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Coordinate -> address cache grown from the point stream, one row per point.

    Each micro-batch geocodes only its distinct rounded points missing from
    the cache and appends the results.  A replayed batch finds its points
    already cached, so the cache never gets a point twice.  Points abroad are
    remembered as well, so that they are not looked up again, but not returned.
    """
    base = _base(spark, root, "geocode_cache", out)
    cache_path = f"{base}/cache"
    areas = Tables(spark, root).admin_areas
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pts = G.distinct_points(batch)
        cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).select("lat", "lon")
        misses = pts.join(cached, ["lat", "lon"], "left_anti")
        coded = G.geocode_hierarchy(misses, areas)
        coded.select("lat", "lon", "address").write.mode("append").parquet(cache_path)

    src = source if source is not None else read_stream(spark, root, "geo_points")
    q = (src.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{base}/checkpoints/geo_points")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("address") != G.ABROAD)


def stream_rolling_affinity(spark: SparkSession, root: str, first="2026-03-13",
                            last=None, days: int = DEFAULT_DAYS, out: str | None = None,
                            sources: dict | None = None) -> DataFrame:
    """Rolling category affinity from the click stream's additive daily counts.

    Only the daily counts are kept between runs; cuts are recomputed for
    every as-of date from ``first`` to ``last`` (default: the newest day).
    """
    base = _base(spark, root, "daily_extracts", out)
    store = ingest(spark, root, base, ("click_log",), sources)
    finalize_complete_days(store, f"{base}/extracts")
    last = as_date(last) if last else store.newest_day("click_log")
    if last is None:
        return spark.createDataFrame(
            [], "as_of DATE, user_key BIGINT, category STRING, total BIGINT, tier INT, score DOUBLE")
    from tierline.plans.inputs import split_click_extracts
    cats, _, _ = split_click_extracts(store.click_long())
    return rolling_affinity_of(cats, first, last, days)


# ---------------------------------------------------------------- reference SQL

def _sql():
    import datetime as _dt

    from tierline.config import DEFAULT_END
    from tierline.plans import duckdb_sql as Q
    from tierline.plans.daily import ROLLING_AFFINITY_SQL
    from tierline.plans.geo_jobs import BUILD_GEOCODE_CACHE_SQL
    all_days = (_dt.date(1900, 1, 1), _dt.date(2999, 12, 31))
    extracts = ("WITH " + Q.window_extract_ctes(*all_days) + """
SELECT category AS extract_name, user_key, event_date, NULL::INT AS hour, count FROM visits
UNION ALL SELECT 'payment', user_key, event_date, NULL::INT, count FROM pay_rows
UNION ALL SELECT 'histogram', user_key, event_date, hour, count FROM hist""")
    tiers = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS)
             + "\nSELECT user_key, total_score, income FROM scores")
    return extracts, tiers, BUILD_GEOCODE_CACHE_SQL, ROLLING_AFFINITY_SQL


(STREAM_DAILY_EXTRACTS_SQL, STREAM_INCOME_TIERS_SQL, STREAM_GEOCODE_CACHE_SQL,
 STREAM_ROLLING_AFFINITY_SQL) = _sql()
