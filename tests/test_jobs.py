"""Job behaviour: partitioned writes, reruns, restarts, empty days, missing inputs."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from tierline.config import Campaign
from tierline.plans import collection, daily, segmentation
from tierline.plans.inputs import EXTRACT_NAMES, extracts_from_store

SMALL = "sf0.001"


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            if not n.startswith(".") and not n.startswith("_"):
                p = os.path.join(dirpath, n)
                out[os.path.relpath(p, folder)] = os.path.getmtime(p)
    return out


def test_collect_rerun_replaces_only_its_day(spark, tmp_path):
    root = data_dir(SMALL)
    store = str(tmp_path / "extracts")
    a = collection.collect_daily_extracts(spark, root, "2026-03-27", store=store)
    collection.collect_daily_extracts(spark, root, "2026-03-28", store=store)
    before = {k: v for k, v in _files(store).items() if "2026-03-28" in k}
    again = collection.collect_daily_extracts(spark, root, "2026-03-27", store=store)
    after = {k: v for k, v in _files(store).items() if "2026-03-28" in k}
    assert before == after
    assert sorted(spark_rows(a)) == sorted(spark_rows(again))
    assert sorted(r.extract_name for r in a.collect()) == sorted(EXTRACT_NAMES)


def test_empty_day_writes_empty_partitions(spark, tmp_path):
    root = data_dir(SMALL)
    store = str(tmp_path / "extracts")
    out = collection.collect_daily_extracts(spark, root, "2026-05-01", store=store)
    assert {r.n_rows for r in out.collect()} == {0}
    for name in EXTRACT_NAMES:
        assert os.path.isdir(os.path.join(store, name, "event_date=2026-05-01"))
    ex = extracts_from_store(spark, store, "2026-05-01", "2026-05-01")
    assert ex.histogram.count() == 0


def test_range_collection_equals_daily_runs(spark, tmp_path):
    root = data_dir(SMALL)
    rng = collection.collect_range_extracts(spark, root, "2026-03-26", "2026-03-28",
                                            store=str(tmp_path / "a"))
    rows = []
    for d in ("2026-03-26", "2026-03-27", "2026-03-28"):
        day = collection.collect_daily_extracts(spark, root, d, store=str(tmp_path / "b"))
        rows += [(r.extract_name, dt.date.fromisoformat(d), r.n_rows, r.users)
                 for r in day.collect() if r.n_rows > 0]
    assert sorted(spark_rows(rng)) == sorted(rows)


def test_missing_raw_input_fails(spark, tmp_path):
    empty_root = str(tmp_path / "no_tables")
    os.makedirs(empty_root)
    with pytest.raises(AnalysisException):
        collection.collect_daily_extracts(spark, empty_root, "2026-03-28",
                                          store=str(tmp_path / "x"))


def test_daily_run_outputs_rerun_and_resume(spark, tmp_path):
    root = data_dir(SMALL)
    out = str(tmp_path / "run")
    preds = daily.daily_run(spark, root, out=out)
    want = segmentation.resolve_identities(spark, root).select("browser_id", "income")
    assert sorted(spark_rows(preds)) == sorted(spark_rows(want))
    scores = spark.read.parquet(os.path.join(out, "scores", "as_of=2026-03-28"))
    assert scores.count() == segmentation.segment_users(spark, root).count()
    # A plain rerun recomputes and gives the same rows.
    again = daily.daily_run(spark, root, out=out)
    assert sorted(spark_rows(again)) == sorted(spark_rows(preds))
    # A restart with resume skips the finished stages: no file is rewritten.
    files = _files(out)
    resumed = daily.daily_run(spark, root, out=out, resume=True)
    assert sorted(spark_rows(resumed)) == sorted(spark_rows(preds))
    changed = {k for k, v in _files(out).items() if files.get(k) != v}
    assert all(k.startswith("_runs") for k in changed), changed


def test_scoring_reads_what_the_daily_jobs_collected(spark, tmp_path, monkeypatch):
    root, out = data_dir(SMALL), str(tmp_path)
    want = sorted(spark_rows(segmentation.segment_users(spark, root, days=2, out=out)))
    daily.daily_run(spark, root, days=2, out=out)

    def no_raw_logs(*args, **kwargs):
        raise AssertionError("the raw logs were read")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "score_window", no_raw_logs)
        assert sorted(spark_rows(segmentation.segment_users(spark, root, days=2, out=out))) == want
        with pytest.raises(AssertionError):  # the day before these two was never collected
            segmentation.segment_users(spark, root, days=3, out=out)


def test_export_writes_audiences_and_manifests(spark, tmp_path):
    root = data_dir(SMALL)
    out = str(tmp_path / "exp")
    campaigns = [Campaign(1, 111, dt.date(2026, 12, 31), "Live#111"),
                 Campaign(2, 222, dt.date(2026, 3, 1), "Gone#222")]
    aud = daily.export_campaigns(spark, root, today="2026-03-28", campaigns=campaigns, out=out)
    folder = os.path.join(out, "campaigns", "as_of=2026-03-28")
    assert not os.path.exists(os.path.join(folder, "audiences", "Gone#222"))
    assert not os.path.exists(os.path.join(folder, "manifests", "Gone#222"))
    lines = []
    aud_dir = os.path.join(folder, "audiences", "Live#111")
    for n in os.listdir(aud_dir):
        if n.endswith(".gz"):
            with gzip.open(os.path.join(aud_dir, n), "rt") as fh:
                lines += [ln.rstrip("\n") for ln in fh if ln.strip()]
    assert len(lines) == aud.count()
    assert all(ln.endswith(" 111") for ln in lines)
    man_dir = os.path.join(folder, "manifests", "Live#111")
    docs = []
    for n in os.listdir(man_dir):
        if n.endswith(".json"):
            with open(os.path.join(man_dir, n)) as fh:
                docs += [json.loads(x) for x in fh if x.strip()]
    assert docs == [{"name": "Live#111", "category_id": 111, "start_date": "2026-03-28",
                     "end_date": "2026-12-31", "is_runnable": False}]
    want = segmentation.resolve_identities(spark, root).where(F.col("income") == 1)
    assert aud.count() == want.count()


def test_backfill_dates_are_independent_and_restartable(spark, tmp_path):
    root = data_dir(SMALL)
    out = str(tmp_path / "bf")
    one = daily.backfill_segments(spark, root, "2026-03-27", "2026-03-27", out=out)
    two = daily.backfill_segments(spark, root, "2026-03-26", "2026-03-27", out=out)
    first = sorted(spark_rows(one))
    assert first == sorted(r for r in spark_rows(two) if r[0] == dt.date(2026, 3, 27))
    direct = segmentation.segment_users(spark, root, end="2026-03-26").select(
        F.lit(dt.date(2026, 3, 26)).alias("as_of"), "user_key", "total_score", "income")
    assert sorted(spark_rows(direct)) == sorted(
        r for r in spark_rows(two) if r[0] == dt.date(2026, 3, 26))


def test_resume_rebuilds_lost_predictions_and_ignores_other_settings(spark, tmp_path):
    root, out = data_dir(SMALL), str(tmp_path)
    first = sorted(spark_rows(daily.daily_run(spark, root, out=out, days=2)))
    scored = next(d for d in os.listdir(out) if d.startswith("settings-"))
    # predictions whose write never ended: what a stopped run leaves behind
    os.remove(os.path.join(out, scored, "predictions", "as_of=2026-03-28", "_SUCCESS"))
    assert sorted(spark_rows(daily.daily_run(spark, root, out=out, days=2, resume=True))) == first
    more = daily.backfill_segments(spark, root, first="2026-03-28", days=2, out=out).count()
    fewer = daily.backfill_segments(spark, root, first="2026-03-28", days=1, out=out).count()
    assert fewer < more


def test_unfinished_predictions_are_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily.read_predictions(spark, str(tmp_path), "2026-03-28")


def test_range_write_clears_days_that_became_empty(spark, tmp_path):
    from tierline.sources.sinks import write_date_partitions
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2))], "user_key long, event_date date")
    write_date_partitions(rows, path, "2026-03-01", "2026-03-02")
    write_date_partitions(rows.where("user_key = 1"), path, "2026-03-01", "2026-03-02")
    assert [r["user_key"] for r in spark.read.parquet(path).collect()] == [1]
    write_date_partitions(rows.limit(0), str(tmp_path / "none"), "2026-03-01", "2026-03-02")
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0


def test_missing_input_column_fails(spark, tmp_path):
    from tierline.sources.tables import require_columns
    spark.createDataFrame([("u",)], "user_id string").write.parquet(str(tmp_path / "click_log.parquet"))
    with pytest.raises(ValueError, match="request"):
        require_columns(spark, str(tmp_path), ["click_log"])


def test_campaign_files_hold_ids_as_they_are(spark, tmp_path):
    preds = spark.createDataFrame([("", 0), ("a b", 0)], "browser_id string, income int")
    live, gone = (Campaign(name=n, target=0, category_id=7, end_date=d)
                  for n, d in (("Live", dt.date(2026, 4, 1)), ("Old", dt.date(2026, 3, 20))))
    daily.write_campaigns(spark, preds, [live, gone], "2026-03-20", str(tmp_path))
    daily.write_campaigns(spark, preds, [live, gone], "2026-03-28", str(tmp_path))
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "audiences" / "Live")).collect()]
    assert sorted(lines) == [" 7", "a b 7"]
    assert not (tmp_path / "audiences" / "Old").exists() and not (tmp_path / "manifests" / "Old").exists()


def test_payment_patterns_are_literal_but_for_wildcards(spark):
    from tierline.operators.extracts import payment_match
    urls = ["x.test/pay?ok=1", "x.test/payok=1", "a.b", "axb", None, "back\\slash"]
    df = spark.createDataFrame([(u, None) for u in urls], "request string, redirect string")
    many = [f"%never{i}%" for i in range(12_000)]
    found = df.where(payment_match(["%pay?ok%", "a.b", "back\\%", *many])).collect()
    assert [r["request"] for r in found] == ["x.test/pay?ok=1", "a.b", "back\\slash"]


def test_chi_square_with_an_empty_period(spark):
    from tierline.plans.diagnostics import chi_square_of
    cells = spark.createDataFrame([("a", 0, 5.0), ("a", 1, 5.0), ("b", 0, 0.0), ("b", 1, 0.0)], "p string, t int, o double")
    assert chi_square_of(cells, "p", "t", "o", 2, 2).first()["statistic"] == 0.0
