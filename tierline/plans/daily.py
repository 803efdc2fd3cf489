"""Production jobs: daily run, backfill, campaign export, rolling views.

Outputs live under one folder (by default ``<spark.checkpoint.dir>/tierline``):

``extracts/<name>/event_date=<d>/``    daily extracts (parquet)
``scores/as_of=<d>/``                  full score table (parquet)
``predictions/as_of=<d>/``             ``browser_id,income`` (gzip CSV, header)
``campaigns/as_of=<d>/audiences/<name>/`` ``browser_id category_id`` lines (gzip)
``campaigns/as_of=<d>/manifests/<name>/`` one JSON manifest per active campaign
``_runs/``                             finished (job, stage, day) records

Every stage writes through Spark with overwrite semantics, so rerunning a
date replaces its outputs; with ``resume=True`` a restarted job skips the
stages already recorded as finished and continues with the first missing one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.config import (CATEGORY_TIER_SCORES, DEFAULT_DAYS, DEFAULT_END, TIER_FRACTIONS, Campaign,
                             Scorecard, default_campaigns)
from tierline.functions.scoring import lookup, tier_ties_down
from tierline.operators.sliding import each_date, sliding_cuts, sliding_totals
from tierline.plans import duckdb_sql as Q
from tierline.plans.collection import collect_extracts
from tierline.plans.inputs import extracts_from_store, window_start
from tierline.plans.scoring import lookups, resolve_identities, score_extracts, score_window
from tierline.session import checkpointed, dataset_path
from tierline.sources.sinks import (STARTED, days_in, done_stages, is_complete, mark_done,
                                    read_csv_extract, write_csv, write_table)
from tierline.sources.tables import Tables, as_date, scan_range

LOG = logging.getLogger("tierline")

PREDICTION_SCHEMA = T.StructType([T.StructField("browser_id", T.StringType()),
                                  T.StructField("income", T.IntegerType())])


def _base(spark: SparkSession, root: str, out: str | None) -> str:
    return (out or dataset_path(spark, root)).rstrip("/")


def _settings_base(base: str, days: int, card: Scorecard) -> str:
    """Folder of scores and run records: runs with other settings never mix."""
    if days == DEFAULT_DAYS and card == Scorecard():
        return base
    return f"{base}/settings-{hashlib.sha1(repr((days, card)).encode()).hexdigest()[:12]}"


def _contiguous(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    runs = []
    for d in sorted(days):
        if runs and d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def ensure_extracts(spark: SparkSession, root: str, base: str, days: list[dt.date],
                    always: list[dt.date] = ()) -> None:
    """Collect the days whose extracts are not recorded as finished (and ``always``)."""
    runs_path = f"{base}/_runs"
    done = done_stages(spark, runs_path, "collect")
    missing = sorted({d for d in days if ("extracts", d) not in done} | set(always))
    for start, end in _contiguous(missing):
        collect_extracts(spark, root, start, end, f"{base}/extracts")
        mark_done(spark, runs_path, "collect", "extracts", *days_in(start, end))


def read_predictions(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Written predictions of a date; an error if there are none."""
    path = f"{base}/predictions/as_of={as_date(as_of).isoformat()}"
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no finished predictions in {path}")
    return read_csv_extract(spark, path, PREDICTION_SCHEMA)


def _is_scored(spark: SparkSession, base: str, as_of: dt.date) -> bool:
    return all(is_complete(spark, f"{base}/{kind}/as_of={as_of.isoformat()}") for kind in ("scores", "predictions"))


def score_and_predict(spark: SparkSession, root: str, base: str, as_of, days: int,
                      card: Scorecard = Scorecard()) -> None:
    """Score the window from the extracts under ``base``; write the score table and predictions."""
    as_of = as_date(as_of)
    ex = extracts_from_store(spark, f"{base}/extracts", window_start(as_of, days), as_of)
    catalog, region_dim = lookups(spark, root, card)
    publish_scores(spark, root, _settings_base(base, days, card), as_of,
                   score_extracts(ex, as_of, catalog, region_dim, card))


def publish_scores(spark: SparkSession, root: str, base: str, as_of: dt.date, table: DataFrame) -> DataFrame:
    """Write a date's score table and predictions, log their rows and users, and read the table back."""
    scores_path = f"{base}/scores/as_of={as_of.isoformat()}"
    write_table(table, scores_path)
    scores = spark.read.parquet(scores_path)
    preds = resolve_identities(scores, Tables(spark, root).browser_map)
    pred_path = f"{base}/predictions/as_of={as_of.isoformat()}"
    write_csv(preds.select("browser_id", "income"), pred_path)
    # Run log: rows and users per stage, read back from what was written.
    s = scores.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_key").alias("users"),
                   F.count_if(F.col("total_score") > 0).alias("scored_positive")).collect()[0]
    p = read_predictions(spark, base, as_of).count()
    LOG.info("as_of=%s scores rows=%d users=%d positive=%d predictions=%d unmapped=%d",
             as_of, s["rows"], s["users"], s["scored_positive"], p, s["rows"] - p)
    return scores


def window_scores(spark: SparkSession, root: str, end: dt.date, days: int, card: Scorecard = Scorecard(),
                  store: str | None = None, out: str | None = None) -> DataFrame:
    """Score table of one window, from stored extracts wherever there are any.

    Without ``store``, the extracts of the daily jobs under ``out`` are read if every
    day of the window is recorded as collected; otherwise the raw logs are.
    """
    start = window_start(end, days)
    if store is None:
        base = _base(spark, root, out)
        collected = done_stages(spark, f"{base}/_runs", "collect")
        if not all(("extracts", day) in collected for day in days_in(start, end)):
            return score_window(spark, root, end, days, card)
        store = f"{base}/extracts"
    catalog, region_dim = lookups(spark, root, card)
    return score_extracts(extracts_from_store(spark, store, start, end), end, catalog, region_dim, card)


def segment_window(spark: SparkSession, root: str, end, days: int, card: Scorecard = Scorecard(),
                   store: str | None = None, out: str | None = None) -> DataFrame:
    """Score one window (see ``window_scores``) and publish the result."""
    end = as_date(end)
    table = window_scores(spark, root, end, days, card, store, out)
    # checkpointed so the result stays valid when a rerun replaces the files
    return checkpointed(publish_scores(spark, root, _settings_base(_base(spark, root, out), days, card), end, table))


def _campaign_frame(spark: SparkSession, campaigns) -> DataFrame:
    rows = [(c.target, c.category_id, c.end_date, c.name) for c in campaigns]
    return spark.createDataFrame(rows, "target INT, category_id INT, end_date DATE, name STRING")


def active_campaigns(campaigns, today) -> list[Campaign]:
    """Campaigns whose end date is at most two days in the past."""
    today = as_date(today)
    return [c for c in campaigns if c.end_date >= today - dt.timedelta(days=2)]


def audiences(predictions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``(browser_id, category_id, name)`` of every prediction matching a campaign tier."""
    # Campaigns are configuration (a handful of rows): a bounded broadcast.
    return predictions.join(F.broadcast(campaigns), predictions["income"] == campaigns["target"]
                            ).select("browser_id", "category_id", "name")


def write_campaigns(spark: SparkSession, predictions: DataFrame, campaigns, today,
                    folder: str) -> DataFrame:
    """Write one audience file set and one manifest per active campaign; return the audiences.

    Predictions are read and matched once for all campaigns.
    """
    today = as_date(today)
    active = active_campaigns(campaigns, today)
    for part in ("audiences", "manifests"):  # replaces the whole folder, so no expired campaign stays
        spark.createDataFrame([], "value STRING").write.mode("overwrite").text(f"{folder}/{part}")
    if not active:
        return spark.createDataFrame([], "browser_id STRING, category_id INT")
    aud = checkpointed(audiences(predictions, _campaign_frame(spark, active)))
    for c in active:
        one = aud.where(F.col("name") == c.name).select("browser_id", "category_id")
        # plain text: ids are written as they are, empty ones and ones with spaces too
        (one.select(F.concat_ws(" ", F.coalesce("browser_id", F.lit("")), F.col("category_id").cast("string")))
         .write.mode("overwrite").option("compression", "gzip").text(f"{folder}/audiences/{c.name}"))
        manifest = spark.createDataFrame(
            [(c.name, c.category_id, today, c.end_date, False)],
            "name STRING, category_id INT, start_date DATE, end_date DATE, is_runnable BOOLEAN")
        manifest.coalesce(1).write.mode("overwrite").json(f"{folder}/manifests/{c.name}")
    return aud.select("browser_id", "category_id")


def export_campaigns(spark: SparkSession, root: str, today=DEFAULT_END, campaigns=None,
                     end=DEFAULT_END, days: int = DEFAULT_DAYS, out: str | None = None,
                     card: Scorecard = Scorecard()) -> DataFrame:
    """One audience per active campaign from the day's predictions, with manifests.

    Predictions of ``end`` are computed and written first; audiences are then cut
    from the stored predictions.
    """
    campaigns = default_campaigns() if campaigns is None else campaigns
    base = _settings_base(_base(spark, root, out), days, card)
    end = as_date(end)
    scores = window_scores(spark, root, end, days, card, out=out)
    preds = resolve_identities(scores, Tables(spark, root).browser_map)
    write_csv(preds.select("browser_id", "income"), f"{base}/predictions/as_of={end.isoformat()}")
    stored = read_predictions(spark, base, end)
    return write_campaigns(spark, stored, campaigns, today, f"{base}/campaigns/as_of={end.isoformat()}")


EXPORT_CAMPAIGNS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """,
c AS (SELECT * FROM (VALUES (0, 14115), (1, 14118), (2, 14119), (3, 13993)) t(target, category_id))
SELECT CASE WHEN strpos(b.value, '|') > 0 THEN substr(b.value, 1, strpos(b.value, '|') - 1)
  ELSE b.value END AS browser_id, c.category_id
FROM scores s JOIN browser_map b ON b.hash_id = s.user_key JOIN c ON c.target = s.income""")


def daily_run(spark: SparkSession, root: str, as_of=DEFAULT_END, days: int = DEFAULT_DAYS,
              today=None, campaigns=None, out: str | None = None, resume: bool = False,
              card: Scorecard = Scorecard()) -> DataFrame:
    """Scheduled entry point for one date: collect, score the look-back, export.

    Stage 1 collects the as-of day (and any day of the window never
    collected); stage 2 scores the window from the stored extracts and writes
    the score table and predictions; stage 3 writes audiences and manifests.
    With ``resume=True`` stages recorded as finished for this date are
    skipped.  Returns the written predictions.
    """
    as_of = as_date(as_of)
    today = as_date(today) if today else as_of
    campaigns = default_campaigns() if campaigns is None else campaigns
    base = _base(spark, root, out)
    scored = _settings_base(base, days, card)
    runs_path = f"{scored}/_runs"
    if resume:
        done = done_stages(spark, runs_path, "daily_run")
    else:
        done = set()
        mark_done(spark, runs_path, "daily_run", STARTED, as_of)
    window = days_in(window_start(as_of, days), as_of)
    if ("collect", as_of) not in done:
        ensure_extracts(spark, root, base, window, always=[] if resume else [as_of])
        mark_done(spark, runs_path, "daily_run", "collect", as_of)
    if ("score", as_of) not in done or not _is_scored(spark, scored, as_of):
        score_and_predict(spark, root, base, as_of, days, card)
        mark_done(spark, runs_path, "daily_run", "score", as_of)
        done -= {("export", as_of)}
    preds = read_predictions(spark, scored, as_of)
    if ("export", as_of) not in done:
        write_campaigns(spark, preds, campaigns, today,
                        f"{scored}/campaigns/as_of={as_of.isoformat()}")
        mark_done(spark, runs_path, "daily_run", "export", as_of)
    # Checkpointed so the result stays valid when a rerun replaces the files.
    return checkpointed(preds)


DAILY_RUN_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT CASE WHEN strpos(b.value, '|') > 0 THEN substr(b.value, 1, strpos(b.value, '|') - 1)
  ELSE b.value END AS browser_id, s.income
FROM scores s JOIN browser_map b ON b.hash_id = s.user_key""")


def backfill_segments(spark: SparkSession, root: str, first="2026-03-20", last=DEFAULT_END,
                      days: int = DEFAULT_DAYS, out: str | None = None,
                      card: Scorecard = Scorecard()) -> DataFrame:
    """Daily segmentation for every as-of date in ``[first, last]``, each on its own window.

    Extracts of the union of all windows are collected once (days already
    collected are skipped); each date's score table and predictions are
    written under the date, and dates recorded as finished are skipped on a
    restart.  Returns ``(as_of, user_key, total_score, income)`` read back
    from the written score tables.
    """
    first, last = as_date(first), as_date(last)
    base = _base(spark, root, out)
    scored = _settings_base(base, days, card)
    runs_path = f"{scored}/_runs"
    dates = days_in(first, last)
    ensure_extracts(spark, root, base, days_in(window_start(first, days), last))
    done = done_stages(spark, runs_path, "backfill")
    for d in dates:
        if ("score", d) in done and _is_scored(spark, scored, d):
            continue
        score_and_predict(spark, root, base, d, days, card)
        mark_done(spark, runs_path, "backfill", "score", d)
    paths = [f"{scored}/scores/as_of={d.isoformat()}" for d in dates]
    scores = spark.read.option("basePath", f"{scored}/scores").parquet(*paths)
    return scores.select(F.col("as_of").cast("date").alias("as_of"), "user_key", "total_score",
                         "income").transform(checkpointed)


def rolling_affinity_of(visits: DataFrame, first, last, days: int = DEFAULT_DAYS,
                        fractions=TIER_FRACTIONS, tier_scores=CATEGORY_TIER_SCORES) -> DataFrame:
    """Category affinity for every as-of date in ``[first, last]`` in one plan.

    Totals are kept as spans of dates (see ``operators/sliding.py``) and laid out by
    date only for the result.
    """
    first, last = as_date(first), as_date(last)
    spans = sliding_totals(visits, first, last, days)
    cuts = sliding_cuts(spans, last, fractions)
    # One row per (as_of, category): bounded by dates x categories.
    joined = each_date(spans).join(F.broadcast(cuts.drop("n_users")), ["as_of", "category"])
    tier = tier_ties_down(F.col("total"), [F.col(f"cut{i + 1}") for i in range(len(fractions))])
    return joined.select("as_of", "user_key", "category", "total", tier.alias("tier")).withColumn(
        "score", lookup(F.col("tier"), tier_scores).cast("double"))


def _window_visits(spark: SparkSession, root: str, first, last, days: int) -> DataFrame:
    from tierline.operators import extracts as X
    t = Tables(spark, root)
    start = window_start(first, days)
    clicks = scan_range(t.click_log, start, as_date(last))
    return X.daily_category_visits(clicks, X.category_domains(X.clean_rule_lists(t.url_lists)))


def rolling_affinity(spark: SparkSession, root: str, first="2026-03-13", last=DEFAULT_END,
                     days: int = DEFAULT_DAYS) -> DataFrame:
    """Category affinity for each as-of date over its sliding window (batch form)."""
    return rolling_affinity_of(_window_visits(spark, root, first, last, days), first, last, days)


def rolling_cuts(spark: SparkSession, root: str, first="2026-03-13", last=DEFAULT_END,
                 days: int = DEFAULT_DAYS, fractions=TIER_FRACTIONS) -> DataFrame:
    """Per as-of date and category: users and the three percentile cuts of its window."""
    visits = _window_visits(spark, root, first, last, days)
    first, last = as_date(first), as_date(last)
    return sliding_cuts(sliding_totals(visits, first, last, days), last, fractions).select(
        "as_of", "category", F.col("n_users").cast("long"), "cut1", "cut2", "cut3")


def _rolling_sql(first: dt.date, last: dt.date, days: int, body: str) -> str:
    start = window_start(first, days)
    return ("WITH " + Q.window_extract_ctes(start, last) + f""",
asofs AS (SELECT unnest(range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS as_of),
rt AS (SELECT a.as_of, v.user_key, v.category, sum(v.count) AS total FROM asofs a JOIN visits v
  ON v.event_date BETWEEN a.as_of - INTERVAL {days - 1} DAY AND a.as_of GROUP BY ALL),
rc AS (SELECT as_of, category, count(*) AS n_users, quantile_cont(total::DOUBLE, 0.35) AS c1,
  quantile_cont(total::DOUBLE, 0.80) AS c2, quantile_cont(total::DOUBLE, 0.92) AS c3 FROM rt GROUP BY ALL)
""" + body)


ROLLING_CUTS_SQL = _rolling_sql(dt.date(2026, 3, 13), DEFAULT_END, DEFAULT_DAYS,
                                "SELECT as_of, category, n_users, c1 AS cut1, c2 AS cut2, c3 AS cut3 FROM rc")

ROLLING_AFFINITY_SQL = _rolling_sql(dt.date(2026, 3, 13), DEFAULT_END, DEFAULT_DAYS, """,
rtier AS (SELECT rt.*, ((total > c1)::INT + (total > c2)::INT + (total > c3)::INT) AS tier
  FROM rt JOIN rc USING (as_of, category))
SELECT as_of, user_key, category, total, tier,
  (CASE tier WHEN 0 THEN 1.0 WHEN 1 THEN 2.0 WHEN 2 THEN 3.8 ELSE 5.0 END)::DOUBLE AS score FROM rtier""")

BACKFILL_SEGMENTS_SQL = " UNION ALL ".join(
    "SELECT * FROM (WITH " + Q.scoring_ctes(d, DEFAULT_DAYS)
    + f" SELECT DATE '{d}' AS as_of, user_key, total_score, income FROM scores)"
    for d in days_in(dt.date(2026, 3, 20), DEFAULT_END))
