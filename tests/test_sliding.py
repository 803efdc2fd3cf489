"""Sliding windows by change points against one aggregation per date."""

import datetime as dt
import random

from tierline.operators.features import category_affinity, category_totals
from tierline.operators.sliding import sliding_totals
from tierline.plans.daily import rolling_affinity_of

FIRST, LAST = dt.date(2026, 3, 10), dt.date(2026, 3, 16)
SCHEMA = "event_date DATE, user_key LONG, category STRING, count LONG"


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def test_totals_hold_from_entry_to_exit(spark):
    visits = spark.createDataFrame([
        (day(-4), 1, "hotel", 9),   # has left before the first date
        (day(-3), 1, "hotel", 2),   # counts on the first date alone
        (day(2), 1, "hotel", 5), (day(6), 1, "hotel", 5),  # one leaves as its equal enters
        (day(7), 1, "hotel", 7)], SCHEMA)  # after the last date
    got = {tuple(r) for r in sliding_totals(visits, FIRST, LAST, 4).select("total", "since", "until").collect()}
    assert got == {(2, FIRST, FIRST), (5, day(2), LAST)}


def test_each_date_equals_its_own_affinity(spark):
    rng = random.Random(5)
    rows = {(day(rng.randint(-6, 8)), rng.randint(1, 12), rng.choice(["hotel", "tour"])): rng.randint(1, 6)
            for _ in range(150)}
    visits = spark.createDataFrame([(*k, n) for k, n in rows.items()], SCHEMA).cache()
    got = rolling_affinity_of(visits, FIRST, LAST, 4)
    columns = ["user_key", "category", "total", "tier", "score"]
    by_date = {}
    for r in got.select("as_of", *columns).collect():
        by_date.setdefault(r.as_of, []).append(tuple(r)[1:])
    for n in range(7):
        window = visits.where(visits.event_date.between(day(n - 3), day(n)))
        want = category_affinity(category_totals(window)).select(*columns).collect()
        assert sorted(by_date[day(n)]) == sorted(map(tuple, want))


def test_no_visits_give_no_rows(spark):
    assert rolling_affinity_of(spark.createDataFrame([], SCHEMA), FIRST, LAST, 4).count() == 0
