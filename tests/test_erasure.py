"""Erasing users from stored data: what goes, what stays, and a stop midway.

The request and the shared browser ids are made up for these tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tierline.config import default_campaigns
from tierline.plans import daily, erasure
from tierline.plans.inputs import EXTRACT_NAMES
from tierline.sources.sinks import is_complete, write_csv
from tierline.sources.tables import Tables

AS_OF = "2026-03-28"
TARGETS = {c.name: c.target for c in default_campaigns()}


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    """One daily run with everything it stores, and a per-user table of another job."""
    base = str(tmp_path_factory.mktemp("service"))
    daily.daily_run(spark, data_dir("sf0.001"), as_of=AS_OF, days=3, out=base)
    scored = daily._settings_base(base, 3, daily.Scorecard())
    scores = spark.read.parquet(f"{scored}/scores/as_of={AS_OF}")
    write_csv(scores.select("user_key", F.lit('["a"]').alias("addresses")), f"{base}/user_places")
    return base, scored


def copied(base: str, to: str) -> str:
    import shutil

    shutil.copytree(base, to)
    return to


def stored(spark, base: str, scored: str) -> dict[str, Counter]:
    out = {}
    for name in EXTRACT_NAMES:
        rows = spark.read.parquet(f"{base}/extracts/{name}")
        out[name] = Counter(map(tuple, rows.select(sorted(rows.columns)).collect()))
    out["scores"] = Counter(map(tuple, spark.read.parquet(f"{scored}/scores/as_of={AS_OF}").collect()))
    out["predictions"] = Counter(map(tuple, daily.read_predictions(spark, scored, AS_OF).collect()))
    out["places"] = Counter(r.user_key for r in spark.read.option("header", True).csv(f"{base}/user_places").collect())
    for name in os.listdir(f"{scored}/campaigns/as_of={AS_OF}/audiences"):
        if name in TARGETS:
            out[name] = Counter(r.value for r in spark.read.text(f"{scored}/campaigns/as_of={AS_OF}/audiences/{name}").collect())
    return out


def browser_map(spark):
    """The browser map with one browser id that every tenth key shares."""
    shared = F.when(F.col("hash_id") % 10 == 0, F.lit("shared|x")).otherwise(F.col("value"))
    return Tables(spark, data_dir("sf0.001")).browser_map.withColumn("value", shared)


def expected(before: dict[str, Counter], gone: set[int], columns: list[str], browsers: dict[int, str]) -> dict[str, Counter]:
    key = columns.index("user_key")
    after = {n: Counter({r: k for r, k in before[n].items() if r[-1] not in gone}) for n in EXTRACT_NAMES}  # sorted names end in user_key
    after["scores"] = Counter({r: k for r, k in before["scores"].items() if r[key] not in gone})
    after["places"] = Counter({u: k for u, k in before["places"].items() if int(u) not in gone})
    income = columns.index("income")
    lost = Counter((browsers[r[key]], r[income]) for r in before["scores"] if r[key] in gone and r[key] in browsers)
    after["predictions"] = before["predictions"] - lost
    for name, target in TARGETS.items():
        category = next(iter(before[name])).rsplit(" ", 1)[1] if before[name] else ""
        after[name] = before[name] - Counter({f"{b} {category}": k for (b, t), k in lost.items() if t == target})
    return after


def test_erasure_removes_the_users_and_nothing_else(spark, service, tmp_path, monkeypatch):
    base, scored = service
    base2 = copied(base, str(tmp_path / "a"))
    scored2 = scored.replace(base, base2)
    browsers = browser_map(spark)
    # make the stored predictions those of the map with the shared id
    scores = spark.read.parquet(f"{scored2}/scores/as_of={AS_OF}")
    predictions = daily.resolve_identities(scores, browsers).select("browser_id", "income")
    write_csv(predictions, f"{scored2}/predictions/as_of={AS_OF}")
    daily.write_campaigns(spark, daily.read_predictions(spark, scored2, AS_OF), default_campaigns(), AS_OF,
                          f"{scored2}/campaigns/as_of={AS_OF}")
    before = stored(spark, base2, scored2)
    keys = sorted(r.user_key for r in scores.select("user_key").collect())
    gone = {k for k in keys if k % 20 == 0} | set(keys[:3])
    assert any(k % 20 == 10 for k in keys) and any(k % 20 == 0 for k in keys)
    request = spark.createDataFrame([(k,) for k in [*gone, keys[0], 12345, None]], "user_key LONG")
    names = {r.hash_id: r.value.split("|")[0] for r in browsers.collect()}
    want = expected(before, gone, scores.columns, names)

    # the first run stops with a folder half overwritten, the second after a few more
    publish, calls = erasure._Copy.publish, []

    def stop(self, spark):
        if self.kind == "request":
            return
        calls.append(self.path)
        if len(calls) in (2, 6):
            rows = spark.read.parquet(self.copy)
            if self.kind == "days":
                for day in self.days:
                    rows.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{self.path}/event_date={day}")
            else:
                rows.limit(0).write.mode("overwrite").parquet(self.path)
            raise RuntimeError("stopped")
        publish(self, spark)

    run = lambda: erasure.erase_users(spark, base2, request, browsers, "2026-03-26", AS_OF)
    monkeypatch.setattr(erasure._Copy, "publish", stop)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    run()
    assert stored(spark, base2, scored2) == want
    assert is_complete(spark, f"{scored2}/scores/as_of={AS_OF}") and is_complete(spark, f"{scored2}/predictions/as_of={AS_OF}")
    # asking again removes nothing and rewrites nothing
    calls.clear()
    assert {r.removed for r in run().collect()} == {0} and calls == []
    # no copy keeps anybody's rows
    copies = [d for d in os.listdir(f"{base2}/_erasures") if d != "copies" and not d.startswith((".", "_"))]
    assert copies and all(spark.read.parquet(f"{base2}/_erasures/{d}").count() == 0 for d in copies)


def test_erasure_reports_days_and_leaves_others_untouched(spark, service, tmp_path):
    base, scored = service
    base2 = copied(base, str(tmp_path / "b"))
    rows = spark.read.parquet(f"{base2}/extracts/histogram")
    one = rows.groupBy("user_key").agg(F.count_distinct("event_date").alias("n")).where("n = 1").orderBy("user_key").first()
    day = str(rows.where(F.col("user_key") == one.user_key).first().event_date)
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{base2}/extracts/histogram") for f in names
              if f.startswith("part-") and f"event_date={day}" not in d}
    was = {(n, str(r.event_date)): r["count"] for n in EXTRACT_NAMES
           for r in spark.read.parquet(f"{base2}/extracts/{n}").groupBy("event_date").count().collect()}
    report = erasure.erase_users(spark, base2, spark.createDataFrame([(one.user_key,)], "user_key LONG"),
                                 browser_map(spark), "2026-03-26", AS_OF).collect()
    assert {(r.extract_name, str(r.event_date)): r.removed + r.kept for r in report} == was
    assert {str(r.event_date) for r in report if r.extract_name == "histogram" and r.removed} == {day}
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{base2}/extracts/histogram") for f in names
             if f.startswith("part-") and f"event_date={day}" not in d}
    assert before == after
