"""Score diagnostics: the numbers behind the review notebooks.

Distributions (histogram, kernel density, value shares), cohort views, tier
comparisons between scoring windows (shares, chi-square, Kolmogorov-Smirnov),
tier migration between runs, stage counts for run logs and a numeric profile
of the device reports.  All are aggregations over the score table; the only
tables crossed with data are fixed-size grids (bins, density points, tiers),
broadcast by construction.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.config import DEFAULT_DAYS, DEFAULT_END, Scorecard
from tierline.functions.stats import chi2_survival
from tierline.operators import extracts as X
from tierline.operators import locations as L
from tierline.plans import duckdb_sql as Q
from tierline.plans.scoring import resolve_identities, score_window, score_windows
from tierline.plans.segmentation import tier_distribution_of
from tierline.session import checkpointed
from tierline.sources.tables import Tables, read_lookback

SMARTPHONE_DEVICE_SCORES = (3.0, 3.5, 4.5)
DEFAULT_PERIODS = (("daily", 1), ("two_weeks", 14), ("monthly", 28))
COMPARED_PERIODS = (("daily", 1), ("two_weeks", 14))

_SEG = "WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS)


# ---------------------------------------------------------------- distributions

def histogram_of(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins between min and max; the maximum goes to the last bin."""
    spark = values.sparkSession
    stats = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    # One row (a global aggregate): a bounded broadcast.
    v = values.select(F.col(value).alias("v")).crossJoin(F.broadcast(stats))
    raw = F.floor((F.col("v") - F.col("lo")) / w)

    def lower(b):
        return F.col("lo") + b * w

    guess = F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(bins - 1))
    # Correct floating-point edge cases so lower(b) <= v < lower(b + 1) holds.
    b = (F.when(F.col("v") < lower(guess), guess - 1)
         .when((guess < bins - 1) & (F.col("v") >= lower(guess + 1)), guess + 1)
         .otherwise(guess))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))
    counts = v.select(b.cast("int").alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("users"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (F.broadcast(grid).crossJoin(F.broadcast(stats)).join(counts, "bin", "left")
            .select("bin", lower(F.col("bin")).alias("lower"),
                    lower(F.col("bin") + 1).alias("upper"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def score_histogram(spark: SparkSession, root: str, bins: int = 15, floor: float = 5.0,
                    end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    card: Scorecard = Scorecard()) -> DataFrame:
    """Equal-width histogram of total scores at or above ``floor``."""
    scores = score_window(spark, root, end, days, card)
    return histogram_of(scores.where(F.col("total_score") >= floor), "total_score", bins)


SCORE_HISTOGRAM_SQL = _SEG + """,
v AS (SELECT total_score AS v FROM scores WHERE total_score >= 5),
st AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 15 AS w FROM v),
g AS (SELECT b::INT AS bin, lo + b * w AS lower, lo + (b + 1) * w AS upper, lo, hi FROM st, range(15) t(b))
SELECT bin, lower, upper, (SELECT count(*) FROM v WHERE
  CASE WHEN g.hi = g.lo THEN g.bin = 0
       ELSE v.v >= g.lower AND (v.v < g.upper OR g.bin = 14) END) AS users
FROM g"""


def score_density(spark: SparkSession, root: str, floor: float = 5.0, points: int = 100,
                  end=DEFAULT_END, days: int = DEFAULT_DAYS,
                  card: Scorecard = Scorecard()) -> DataFrame:
    """Gaussian kernel density of totals at or above ``floor`` on a fixed grid.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule with the sample deviation).  Values
    are first counted per distinct total, then crossed with the fixed grid.
    """
    scores = score_window(spark, root, end, days, card).where(F.col("total_score") >= floor)
    vals = scores.groupBy(F.col("total_score").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    stats = scores.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("total_score").alias("s"),
                       F.min("total_score").alias("lo"), F.max("total_score").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    start = F.col("lo") - 3 * F.col("h")
    stop = F.col("hi") + 3 * F.col("h")
    g = F.broadcast(grid.crossJoin(F.broadcast(stats)).select(
        "point", "n", "h", (start + F.col("point") * (stop - start) / F.lit(points - 1)).alias("g")))
    contrib = F.col("c") * F.exp(-F.pow(F.col("g") - F.col("x"), 2) / (2 * F.pow(F.col("h"), 2)))
    dens = vals.crossJoin(g).groupBy("point", "g", "n", "h").agg(F.sum(contrib).alias("k"))
    return dens.select("point", F.col("g").alias("x"),
                       (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))


SCORE_DENSITY_SQL = _SEG + """,
v AS (SELECT total_score AS x FROM scores WHERE total_score >= 5),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT p::INT AS point, (lo - 3 * h) + p * ((hi + 3 * h) - (lo - 3 * h)) / 99 AS gx, n, h FROM st, range(100) t(p))
SELECT point, gx AS x, sum(exp(-pow(gx - x, 2) / (2 * pow(h, 2)))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, n, h"""


def score_exceedance(spark: SparkSession, root: str, limits=(15.0, 20.0), end=DEFAULT_END,
                     days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Share of users above each score limit, overall and among smartphone users."""
    scores = score_window(spark, root, end, days, card)
    phone = F.col("device_score").isin(*SMARTPHONE_DEVICE_SCORES) & (F.col("total_score") >= 5)
    aggs = [F.count(F.lit(1)).alias("base_all"), F.count_if(phone).alias("base_phone")]
    for i, lim in enumerate(limits):
        aggs.append(F.count_if(F.col("total_score") > lim).alias(f"all_{i}"))
        aggs.append(F.count_if(phone & (F.col("total_score") > lim)).alias(f"phone_{i}"))
    one = scores.agg(*aggs)
    rows = []
    for i, lim in enumerate(limits):
        for cohort, base, above in (("all", "base_all", f"all_{i}"),
                                    ("smartphone", "base_phone", f"phone_{i}")):
            rows.append(F.struct(F.lit(cohort).alias("cohort"),
                                 F.lit(float(lim)).alias("score_limit"),
                                 F.col(base).cast("long").alias("base"),
                                 F.col(above).cast("long").alias("above"),
                                 F.when(F.col(base) > 0, F.col(above) / F.col(base))
                                 .alias("share")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


SCORE_EXCEEDANCE_SQL = _SEG + """,
c AS (SELECT 'all' AS cohort, total_score FROM scores
  UNION ALL SELECT 'smartphone', total_score FROM scores WHERE device_score IN (3, 3.5, 4.5) AND total_score >= 5),
l AS (SELECT unnest([15.0, 20.0])::DOUBLE AS score_limit),
k AS (SELECT unnest(['all', 'smartphone']) AS cohort)
SELECT k.cohort, l.score_limit, count(c.total_score) AS base,
  count(c.total_score) FILTER (WHERE c.total_score > l.score_limit) AS above,
  CASE WHEN count(c.total_score) > 0 THEN (count(c.total_score) FILTER (WHERE c.total_score > l.score_limit))
    / count(c.total_score) END AS share
FROM k CROSS JOIN l LEFT JOIN c ON c.cohort = k.cohort GROUP BY k.cohort, l.score_limit"""


def cohort_predicates() -> dict:
    """Named cohorts of the score table (a user can be in several)."""
    t = F.col("total_score")
    return {"zero": t == 0, "below_5": (t > 0) & (t < 5), "from_5": t >= 5, "above_20": t > 20,
            "smartphone": F.col("device_score").isin(*SMARTPHONE_DEVICE_SCORES),
            "traveller": F.col("travel_score") > 0}


def select_cohort(scores: DataFrame, name: str) -> DataFrame:
    """Rows of the score table in one named cohort."""
    return scores.where(cohort_predicates()[name])


def cohort_tier_counts(spark: SparkSession, root: str, end=DEFAULT_END,
                       days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Income tier counts inside score-band, smartphone and traveller cohorts."""
    scores = score_window(spark, root, end, days, card)
    cohorts = list(cohort_predicates().items())
    tagged = scores.select("income", F.explode(F.array_compact(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in cohorts]))).alias("cohort"))
    counts = tagged.groupBy("cohort", "income").agg(F.count(F.lit(1)).alias("users"))
    return counts.select("cohort", "income", F.col("users").cast("long"),
                         (F.col("users") / F.sum("users").over(Window.partitionBy("cohort")))
                         .alias("share"))


COHORT_TIER_COUNTS_SQL = _SEG + """,
c AS (SELECT 'zero' AS cohort, income FROM scores WHERE total_score = 0
  UNION ALL SELECT 'below_5', income FROM scores WHERE total_score > 0 AND total_score < 5
  UNION ALL SELECT 'from_5', income FROM scores WHERE total_score >= 5
  UNION ALL SELECT 'above_20', income FROM scores WHERE total_score > 20
  UNION ALL SELECT 'smartphone', income FROM scores WHERE device_score IN (3, 3.5, 4.5)
  UNION ALL SELECT 'traveller', income FROM scores WHERE travel_score > 0)
SELECT cohort, income, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM c GROUP BY cohort, income"""


# ---------------------------------------------------------------- run logs

def stage_counts(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                 card: Scorecard = Scorecard()) -> DataFrame:
    """Rows and distinct users at each stage of the daily scoring."""
    t = Tables(spark, root)
    regions = X.user_regions(read_lookback(t.region_log, end, days))
    devices = X.user_devices(read_lookback(t.device_metrics, end, days), t.hw_codes)
    scored = score_window(spark, root, end, days, card, keep_eligible=True)
    mapped = resolve_identities(scored, t.browser_map)
    stages = [
        ("locations_raw", regions),
        ("locations_distinct", regions.select("user_key", "location").distinct()),
        ("locations_kept", L.first_location_per_province(regions)),
        ("devices", devices.select(*X.DEVICE_COLUMNS).distinct()),
        ("scored", scored),
        ("eligible", scored.where("eligible")),
        ("mapped", mapped),
    ]
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                    F.count_distinct("user_key").cast("long").alias("users"))
             .select(F.lit(name).alias("stage"), "n_rows", "users") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGE_COUNTS_SQL = _SEG + """,
mapped AS (SELECT s.user_key FROM scores s JOIN browser_map b ON b.hash_id = s.user_key),
ddev AS (SELECT DISTINCT user_key, os_name, sys_ram_mb, hw_class, cpu, screen_width, screen_height FROM devices)
SELECT 'locations_raw' AS stage, count(*) AS n_rows, count(DISTINCT user_key) AS users FROM regions
UNION ALL SELECT 'locations_distinct', count(*), count(DISTINCT user_key) FROM (SELECT DISTINCT user_key, location FROM regions)
UNION ALL SELECT 'locations_kept', count(*), count(DISTINCT user_key) FROM kept
UNION ALL SELECT 'devices', count(*), count(DISTINCT user_key) FROM ddev
UNION ALL SELECT 'scored', count(*), count(DISTINCT user_key) FROM scores
UNION ALL SELECT 'eligible', count(*), count(DISTINCT user_key) FROM scores WHERE eligible
UNION ALL SELECT 'mapped', count(*), count(DISTINCT user_key) FROM mapped"""


# ---------------------------------------------------------------- comparisons between runs

def tier_migration(spark: SparkSession, root: str, first="2026-03-21", second=DEFAULT_END,
                   days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Users per (tier at the first run, tier at the second run); null when absent.

    The two runs are merged with one union and aggregation on the user key
    instead of a full outer join.
    """
    first_scores, second_scores = score_windows(spark, root, [(first, days), (second, days)], card)
    a = first_scores.select(
        "user_key", F.col("income").alias("from_income"),
        F.lit(None).cast("int").alias("to_income"))
    b = second_scores.select(
        "user_key", F.lit(None).cast("int").alias("from_income"),
        F.col("income").alias("to_income"))
    per_user = a.unionByName(b).groupBy("user_key").agg(
        F.max("from_income").alias("from_income"), F.max("to_income").alias("to_income"))
    return per_user.groupBy("from_income", "to_income").agg(
        F.count(F.lit(1)).cast("long").alias("users"))


TIER_MIGRATION_SQL = ("WITH a AS (WITH " + Q.scoring_ctes(dt.date(2026, 3, 21), DEFAULT_DAYS)
                      + " SELECT user_key, income FROM scores),\nb AS (WITH "
                      + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """ SELECT user_key, income FROM scores)
SELECT a.income AS from_income, b.income AS to_income, count(*) AS users
FROM a FULL OUTER JOIN b USING (user_key) GROUP BY ALL""")


def _period_counts(spark, root, end, periods, card) -> DataFrame:
    return _tiers_by_period(periods, score_windows(spark, root, [(end, days) for _, days in periods], card))


def _tiers_by_period(periods, scored: list[DataFrame]) -> DataFrame:
    parts = []
    for (name, _), scores in zip(periods, scored):
        dist = tier_distribution_of(scores)
        parts.append(dist.select(F.lit(name).alias("period_name"), "income", "users", "share",
                                 "cum_share"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_tier_shares(spark: SparkSession, root: str, end=DEFAULT_END,
                       periods=DEFAULT_PERIODS, card: Scorecard = Scorecard()) -> DataFrame:
    """Income tier counts and shares of daily, two-week and monthly scoring windows."""
    return _period_counts(spark, root, end, periods, card).select(
        "period_name", "income", "users", "share")


def _period_sql(periods) -> str:
    parts = []
    for name, days in periods:
        parts.append(f"p_{name} AS (WITH " + Q.scoring_ctes(DEFAULT_END, days) + f""",
t AS (SELECT unnest([0, 1, 2, 3]) AS income)
SELECT '{name}' AS period_name, t.income, count(s.user_key) AS users
FROM t LEFT JOIN scores s ON s.income = t.income GROUP BY t.income)""")
    union = " UNION ALL ".join(f"SELECT * FROM p_{name}" for name, _ in periods)
    return "WITH " + ",\n".join(parts) + f",\npc AS ({union})"


PERIOD_TIER_SHARES_SQL = _period_sql(DEFAULT_PERIODS) + """
SELECT period_name, income, users, users / sum(users) OVER (PARTITION BY period_name) AS share FROM pc"""


def period_chi_square(spark: SparkSession, root: str, end=DEFAULT_END,
                      periods=COMPARED_PERIODS, card: Scorecard = Scorecard()) -> DataFrame:
    """Pearson chi-square test of independence between scoring window and tier."""
    counts = _period_counts(spark, root, end, periods, card).select(
        "period_name", "income", F.col("users").cast("double").alias("o"))
    return chi_square_of(counts, "period_name", "income", "o", n_rows=len(periods), max_cols=4)


def chi_square_of(counts: DataFrame, row: str, col: str, weight: str, n_rows: int,
                  max_cols: int) -> DataFrame:
    """Pearson statistic, degrees of freedom and p-value of a count table.

    ``counts`` lists every (row, col) cell (zeros included); columns empty in
    every row are left out.  ``n_rows`` is the number of table rows and
    ``max_cols`` the most columns the table can have.
    """
    w_col = Window.partitionBy(col)
    w_row = Window.partitionBy(row)
    w_all = Window.partitionBy(F.lit(1))
    cells = counts.select(row, col, F.col(weight).alias("o"),
                          F.sum(weight).over(w_col).alias("ct"))
    cells = cells.where(F.col("ct") > 0).select(
        row, col, "o", "ct", F.sum("o").over(w_row).alias("rt"), F.sum("o").over(w_all).alias("n"))
    e = F.col("rt") * F.col("ct") / F.col("n")
    summary = cells.agg(F.coalesce(F.sum(F.try_divide(F.pow(F.col("o") - e, F.lit(2)), e)), F.lit(0.0)).alias("statistic"),
                        F.count_distinct(col).alias("n_cols"), F.max("n").alias("n"))
    # dof depends on how many columns are non-empty: build p for each
    # possible column count and pick the right one at run time.
    dof = (F.lit(n_rows - 1) * (F.col("n_cols") - 1)).cast("int")
    p = None
    for k in range(1, (n_rows - 1) * max_cols + 1):
        branch = chi2_survival(F.col("statistic"), k)
        p = F.when(dof == k, branch) if p is None else p.when(dof == k, branch)
    return summary.select(F.col("statistic"), dof.alias("dof"), p.alias("p_value"),
                          F.col("n").cast("long").alias("n"))


def period_ks_compare(spark: SparkSession, root: str, end=DEFAULT_END,
                      periods=COMPARED_PERIODS, card: Scorecard = Scorecard()) -> DataFrame:
    """Largest gap between two windows' cumulative tier shares, with two critical limits."""
    (first, _), (second, _) = periods[:2]
    return ks_of(_period_counts(spark, root, end, periods[:2], card), first, second)


def ks_of(dist: DataFrame, n1_name: str, n2_name: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of two periods' tiers (``period_name, income, users, cum_share``)."""
    wide = dist.groupBy("income").agg(
        F.max(F.when(F.col("period_name") == n1_name, F.col("cum_share"))).alias("f1"),
        F.max(F.when(F.col("period_name") == n2_name, F.col("cum_share"))).alias("f2"),
        F.max(F.when(F.col("period_name") == n1_name, F.col("users"))).alias("u1"),
        F.max(F.when(F.col("period_name") == n2_name, F.col("users"))).alias("u2"))
    one = wide.agg(F.max(F.abs(F.col("f1") - F.col("f2"))).alias("d"),
                   F.sum("u1").cast("long").alias("n1"), F.sum("u2").cast("long").alias("n2"))
    return one.select("d", "n1", "n2", F.lit(1.36 / math.sqrt(4)).alias("ref_limit"),
                      (F.lit(1.36) * F.sqrt(F.try_divide(  # null if a window has no users
                          F.col("n1") + F.col("n2"), F.col("n1") * F.col("n2")))).alias("usual_limit"))


PERIOD_KS_COMPARE_SQL = _period_sql(COMPARED_PERIODS) + """,
cum AS (SELECT period_name, income, users,
  sum(users) OVER (PARTITION BY period_name ORDER BY income) / sum(users) OVER (PARTITION BY period_name) AS f
  FROM pc)
SELECT max(abs(a.f - b.f)) AS d, sum(a.users) AS n1, sum(b.users) AS n2, 0.68 AS ref_limit,
  1.36 * sqrt((sum(a.users) + sum(b.users)) / (sum(a.users) * sum(b.users))) AS usual_limit
FROM cum a JOIN cum b ON a.income = b.income AND a.period_name = 'daily' AND b.period_name = 'two_weeks'"""


# ---------------------------------------------------------------- profiling

_INT_TYPES = (("TINYINT", 8), ("SMALLINT", 16), ("INT", 32), ("BIGINT", 64))


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Min, max, nulls and narrowest signed integer type of numeric columns, one pass."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("long").alias(f"{c}__min"), F.max(c).cast("long").alias(f"{c}__max"),
                 F.max(F.col(c).isNull()).alias(f"{c}__nulls")]
    one = df.agg(*aggs)
    rows = []
    for c in columns:
        lo, hi, nulls = F.col(f"{c}__min"), F.col(f"{c}__max"), F.coalesce(
            F.col(f"{c}__nulls"), F.lit(False))
        need_lo = F.when(nulls, lo.cast("decimal(20,0)") - 1).otherwise(lo.cast("decimal(20,0)"))
        narrow = None
        for name, bits in _INT_TYPES:
            fits = ((need_lo >= F.lit(-(2 ** (bits - 1))).cast("decimal(20,0)"))
                    & (hi.cast("decimal(20,0)") <= F.lit(2 ** (bits - 1) - 1).cast("decimal(20,0)")))
            fits = F.coalesce(fits, F.lit(True)) if name == "TINYINT" else fits
            narrow = F.when(fits, F.lit(name)) if narrow is None else narrow.when(fits, F.lit(name))
        narrow = narrow.otherwise(F.lit("DECIMAL"))
        rows.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_value"),
                             hi.alias("max_value"), nulls.alias("has_nulls"),
                             narrow.alias("narrowest")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Range, nulls and narrowest signed integer type of the device report's numeric columns."""
    return profile_columns(Tables(spark, root).device_metrics,
                           ["sys_ram_mb", "hw_class", "cpu", "screen"])


PROFILE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(f"""SELECT '{c}' AS column_name, min({c})::BIGINT AS min_value,
  max({c})::BIGINT AS max_value, count(*) > count({c}) AS has_nulls,
  CASE WHEN min({c}) IS NULL THEN 'TINYINT'
    WHEN min({c})::HUGEINT - (count(*) > count({c}))::INT >= -128 AND max({c}) <= 127 THEN 'TINYINT'
    WHEN min({c})::HUGEINT - (count(*) > count({c}))::INT >= -32768 AND max({c}) <= 32767 THEN 'SMALLINT'
    WHEN min({c})::HUGEINT - (count(*) > count({c}))::INT >= -2147483648 AND max({c}) <= 2147483647 THEN 'INT'
    ELSE 'BIGINT' END AS narrowest FROM device_metrics""" for c in ("sys_ram_mb", "hw_class", "cpu", "screen"))


def score_diagnostics(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                      periods=COMPARED_PERIODS, card: Scorecard = Scorecard()) -> DataFrame:
    """One long review table ``(section, label, value)`` of the scores of ``end``.

    It holds a summary, the tiers, shares above limits and a histogram of the
    score table; then the tiers of two shorter or longer windows (``periods``)
    with the chi-square and Kolmogorov-Smirnov tests of their difference.
    """
    scores, *others = score_windows(spark, root, [(end, days), *((end, n) for _, n in periods)], card)
    review = review_scores(checkpointed(scores))
    return review.unionByName(compare_tiers(checkpointed(_tiers_by_period(periods, others)), [n for n, _ in periods]))


def _long(one_row: DataFrame, section: str, columns) -> DataFrame:
    """The columns of a single row as ``(section, label, value)`` rows."""
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
        for c in columns])))


def compare_tiers(dist: DataFrame, names: list[str]) -> DataFrame:
    """Tier shares of two periods and the tests of their difference."""
    shares = dist.select(F.concat(F.lit("tier_share_"), "period_name").alias("section"),
                         F.col("income").cast("string").alias("label"), F.col("share").alias("value"))
    cells = dist.select("period_name", "income", F.col("users").cast("double").alias("o"))
    chi = chi_square_of(cells, "period_name", "income", "o", n_rows=len(names), max_cols=4)
    return (shares.unionByName(_long(chi, "chi_square", ("statistic", "dof", "p_value")))
            .unionByName(_long(ks_of(dist, *names[:2]), "kolmogorov_smirnov", ("d", "ref_limit", "usual_limit"))))


def review_scores(scores: DataFrame) -> DataFrame:
    """Summary, tiers, shares above limits and histogram of a score table."""
    summary = scores.agg(F.count(F.lit(1)).cast("double").alias("users"),
                         F.avg("total_score").alias("mean"), F.stddev_samp("total_score").alias("stddev"),
                         F.min("total_score").alias("min"), F.max("total_score").alias("max"))
    summary = summary.select(F.explode(F.array(*[
        F.struct(F.lit("summary").alias("section"), F.lit(k).alias("label"),
                 F.col(k).cast("double").alias("value"))
        for k in ("users", "mean", "stddev", "min", "max")])).alias("r")).select("r.*")
    tiers = tier_distribution_of(scores).select(
        F.lit("tier_share").alias("section"), F.col("income").cast("string").alias("label"),
        F.col("share").alias("value"))
    hist = histogram_of(scores.where(F.col("total_score") >= 5), "total_score", 15).select(
        F.lit("histogram_from_5").alias("section"),
        F.format_number("lower", 3).alias("label"), F.col("users").cast("double").alias("value"))
    above = scores.agg(*[F.avg((F.col("total_score") > lim).cast("double")).alias(str(lim))
                         for lim in (15, 20)])
    above = above.select(F.explode(F.array(*[
        F.struct(F.lit("share_above").alias("section"), F.lit(str(lim)).alias("label"),
                 F.col(f"`{lim}`").alias("value")) for lim in (15, 20)])).alias("r")).select("r.*")
    return summary.unionByName(tiers).unionByName(hist).unionByName(above)


def preview(df: DataFrame, n: int = 20, key: str = "user_key") -> DataFrame:
    """The first ``n`` rows in ``key`` order, for a quick look at a table."""
    return df.orderBy(key).limit(n)
