"""Daily segmentation reports: score table, cuts, identities, audiences, tiering views.

Every function here takes ``(spark, root)`` plus keyword parameters with the
default run settings and returns a DataFrame; ``root`` is the folder holding
the raw Parquet tables.  The ``*_SQL`` constants state the same results in
plain SQL over those tables (DuckDB dialect) and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import DEFAULT_DAYS, DEFAULT_END, FIXED_CUTS, Scorecard
from tierline.functions.scoring import tier_ties_up
from tierline.operators import tiers as TI
from tierline.operators.percentiles import approx_cuts
from tierline.plans import duckdb_sql as Q
from tierline.plans.daily import segment_window
from tierline.plans.scoring import resolve_identities as _resolve
from tierline.plans.scoring import features_window, merge_scores, score_window
from tierline.sources.tables import Tables


def segment_users(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                  card: Scorecard = Scorecard(), store: str | None = None, out: str | None = None) -> DataFrame:
    """Flagship scoring: one row per user with all scores, total and income tier 0-3.

    The window's extracts are read from a folder written by the collection jobs
    (``store``; days never collected are skipped), by default that of the daily
    jobs under ``out``.  If those have not collected the whole window, the raw logs
    are read instead.  The score table and the predictions are written under ``out``
    (by default the folder of the daily jobs), and their row and user counts
    are logged.
    """
    return segment_window(spark, root, end, days, card, store, out)


SEGMENT_USERS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + "\n"
                     + Q.SCORE_TABLE_SELECT)


def income_cuts(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                card: Scorecard = Scorecard()) -> DataFrame:
    """The three income cuts and the populations behind them (one row)."""
    scored = TI.total_and_eligibility(merge_scores(features_window(spark, root, end, days, card)))
    ws_only = (F.col("total_score") > 0) & F.col("work_station") & F.col("booking") & (
        F.col("payment_score") == 0)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if("eligible").alias("n_eligible"),
        F.count_if(ws_only).alias("n_ineligible_workstation"))
    cuts = TI.income_cuts(scored, card.tier_fractions)
    return counts.crossJoin(cuts).select("n_users", "n_eligible", "n_ineligible_workstation",
                                         "cut1", "cut2", "cut3")


INCOME_CUTS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT (SELECT count(*) FROM scores) AS n_users,
  (SELECT count(*) FROM scores WHERE eligible) AS n_eligible,
  (SELECT count(*) FROM scores WHERE total_score > 0 AND work_station AND booking
     AND payment_score = 0) AS n_ineligible_workstation,
  c1 AS cut1, c2 AS cut2, c3 AS cut3 FROM icuts""")


def approx_income_cuts(spark: SparkSession, root: str, end=DEFAULT_END,
                       days: int = DEFAULT_DAYS, card: Scorecard = Scorecard(),
                       accuracy: int = 10_000) -> DataFrame:
    """Income cuts from a quantile sketch: each is an eligible total within 1/accuracy rank error."""
    scored = TI.total_and_eligibility(merge_scores(features_window(spark, root, end, days, card)))
    cuts = approx_cuts(scored.where("eligible"), "total_score", card.tier_fractions,
                       accuracy=accuracy, n_col="n_eligible")
    return cuts.select(F.col("n_eligible").cast("long"), "cut1", "cut2", "cut3")


def resolve_identities(spark: SparkSession, root: str, end=DEFAULT_END,
                       days: int = DEFAULT_DAYS, card: Scorecard = Scorecard(), out: str | None = None) -> DataFrame:
    """Scored users as browser ids with their tier; unmapped users dropped after tiering.

    The predictions are also written (``browser_id,income`` with a header), as by ``segment_users``.
    """
    return _resolve(segment_users(spark, root, end, days, card, out=out), Tables(spark, root).browser_map)


RESOLVE_IDENTITIES_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT s.user_key, CASE WHEN strpos(b.value, '|') > 0 THEN substr(b.value, 1, strpos(b.value, '|') - 1)
  ELSE b.value END AS browser_id, s.income
FROM scores s JOIN browser_map b ON b.hash_id = s.user_key""")


def select_audience(spark: SparkSession, root: str, target: int = 3, category_id: int = 13993,
                    end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    card: Scorecard = Scorecard()) -> DataFrame:
    """One tier's browser ids tagged with a campaign category (no date gate)."""
    preds = _resolve(score_window(spark, root, end, days, card), Tables(spark, root).browser_map)
    return preds.where(F.col("income") == target).select(
        "browser_id", F.lit(category_id).cast("int").alias("category_id"))


SELECT_AUDIENCE_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT CASE WHEN strpos(b.value, '|') > 0 THEN substr(b.value, 1, strpos(b.value, '|') - 1)
  ELSE b.value END AS browser_id, 13993 AS category_id
FROM scores s JOIN browser_map b ON b.hash_id = s.user_key WHERE s.income = 3""")


def tier_distribution_of(scores: DataFrame, tiers=(0, 1, 2, 3)) -> DataFrame:
    """Users, share and running share per tier, empty tiers included."""
    spark = scores.sparkSession
    tier_df = spark.createDataFrame([(t,) for t in tiers], "income INT")
    counts = scores.groupBy("income").agg(F.count(F.lit(1)).alias("users"))
    # A fixed list of tiers: a bounded broadcast.
    joined = F.broadcast(tier_df).join(counts, "income", "left").select(
        "income", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    from pyspark.sql import Window
    w_all = Window.partitionBy(F.lit(1))
    w_cum = Window.partitionBy(F.lit(1)).orderBy("income").rowsBetween(
        Window.unboundedPreceding, 0)
    total = F.sum("users").over(w_all)
    share = F.when(total > 0, F.col("users") / total)
    return joined.select("income", "users", share.alias("share"),
                         F.when(total > 0, F.sum("users").over(w_cum) / total).alias("cum_share"))


def tier_distribution(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                      card: Scorecard = Scorecard()) -> DataFrame:
    """Users, share and cumulative share per income tier 0-3 of the daily scoring."""
    return tier_distribution_of(score_window(spark, root, end, days, card))


TIER_DISTRIBUTION_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """,
t AS (SELECT unnest([0, 1, 2, 3]) AS income),
c AS (SELECT t.income, count(s.user_key) AS users FROM t LEFT JOIN scores s ON s.income = t.income
  GROUP BY t.income)
SELECT income, users, users / sum(users) OVER () AS share,
  sum(users) OVER (ORDER BY income) / sum(users) OVER () AS cum_share FROM c""")


def value_counts(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                 card: Scorecard = Scorecard()) -> DataFrame:
    """Users per distinct value of each score column and of the income tier."""
    scores = score_window(spark, root, end, days, card)
    cols = list(TI.SCORE_COLUMNS) + ["income"]
    long = scores.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("score_value"))
        for c in cols])).alias("kv")).select("kv.*")
    return long.groupBy("column_name", "score_value").agg(F.count(F.lit(1)).alias("users"))


VALUE_COUNTS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """,
u AS (UNPIVOT (SELECT payment_score, gender_score, age_score, device_score, address_score,
  travel_score, airline_score, luxury_score, resort_score, hotel_score, tour_score, shopping_score,
  income::DOUBLE AS income FROM scores) ON COLUMNS(*) INTO NAME column_name VALUE score_value)
SELECT column_name, score_value, count(*) AS users FROM u GROUP BY ALL""")


def fixed_cut_tiers(spark: SparkSession, root: str, cuts=FIXED_CUTS, end=DEFAULT_END,
                    days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Fixed total-score cuts where ties go up, beside the live percentile tier."""
    scores = score_window(spark, root, end, days, card)
    return scores.select("user_key", "total_score", "income",
                         tier_ties_up(F.col("total_score"), list(cuts)).alias("fixed_tier"))


FIXED_CUT_TIERS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT user_key, total_score, income,
  ((total_score >= 9.5)::INT + (total_score >= 13.0)::INT + (total_score >= 15.5)::INT) AS fixed_tier
FROM scores""")


def top_scorers(spark: SparkSession, root: str, floor: float = 30.0, end=DEFAULT_END,
                days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Users above the floor with their rank (1 + users with a strictly greater total).

    The rank is computed without a global sort: totals above the floor are
    counted per distinct value (few values), a cumulative count over that
    small table gives each value's rank, and it is joined back to the users.
    """
    scores = score_window(spark, root, end, days, card).where(F.col("total_score") > floor)
    from pyspark.sql import Window
    per_value = scores.groupBy("total_score").agg(F.count(F.lit(1)).alias("c"))
    ranks = per_value.select(
        "total_score",
        (F.coalesce(F.sum("c").over(Window.orderBy(F.desc("total_score")).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int").alias("score_rank"))
    return scores.select("user_key", "total_score").join(ranks, "total_score").select(
        "user_key", "total_score", "score_rank")


TOP_SCORERS_SQL = ("WITH " + Q.scoring_ctes(DEFAULT_END, DEFAULT_DAYS) + """
SELECT user_key, total_score, (rank() OVER (ORDER BY total_score DESC))::INT AS score_rank
FROM scores WHERE total_score > 30""")
