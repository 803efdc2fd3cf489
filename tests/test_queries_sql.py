"""Each job against its plain-SQL statement (DuckDB over the same Parquet tables).

Runs on the sf0.01 tables and, for the core jobs, on the ``odd`` tables,
which carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import duckdb
import pytest

from compare import assert_same_rows
from conftest import TABLES, data_dir
from tierline.plans import (catalog_jobs, collection, daily, diagnostics, feature_jobs,
                            geo_jobs, segmentation)
from tierline.streaming import jobs as stream_jobs

MODULES = (collection, feature_jobs, segmentation, diagnostics, geo_jobs, catalog_jobs, daily,
           stream_jobs)


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if callable(getattr(mod, fn, None)):
                    out.append((mod, fn))
    return out


JOBS = _jobs()
CORE = {"segment_users", "income_cuts", "enrich_domains", "daily_category_visits",
        "payment_counts", "hourly_histogram", "demography_snapshot", "user_devices",
        "user_regions", "category_affinity", "device_scores", "location_scores",
        "score_demography", "workstation_flag", "geocode_hierarchy", "geocode_polygon",
        "read_rule_lists", "read_device_catalogs", "build_region_dim", "pseudonymize_users",
        "clean_price_list", "canonicalize_cpus", "profile_numeric_columns"}


@pytest.fixture(scope="module")
def duck_by_scale():
    cons = {}

    def get(scale):
        if scale not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            root = data_dir(scale)
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
            cons[scale] = con
        return cons[scale]
    return get


def test_every_job_has_sql():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, duck_by_scale, tmp_path, mod, name):
    root = data_dir("sf0.01")
    params = inspect.signature(getattr(mod, name)).parameters
    kwargs = {"out": str(tmp_path)} if "out" in params else {}
    df = getattr(mod, name)(spark, root, **kwargs)
    assert_same_rows(df, duck_by_scale("sf0.01"), getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("mod,name", [j for j in JOBS if j[1] in CORE],
                         ids=[n for _, n in JOBS if n in CORE])
def test_job_matches_sql_on_odd_rows(spark, duck_by_scale, mod, name):
    df = getattr(mod, name)(spark, data_dir("odd"))
    assert_same_rows(df, duck_by_scale("odd"), getattr(mod, name.upper() + "_SQL"))
