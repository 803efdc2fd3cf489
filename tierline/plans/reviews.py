"""Reviews of the scorecard, its rule lists and lookups, and the audiences.

They answer what a data team asks between runs: do the scores still predict
payments, do they drift, which dictionary entries are missing, which domains
belong on a category list, how much of an audience is replaced, and what the
address cache saves.

Each review has a function over DataFrames (``..._of``) and a job over the raw
tables under ``root`` that calls it with the default run settings.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.config import ABROAD, CATEGORIES, DEFAULT_DAYS, DEFAULT_END, Scorecard, default_campaigns
from tierline.operators import extracts as X
from tierline.operators import features as FE
from tierline.operators import geocode as G
from tierline.operators import tiers as TI
from tierline.plans.daily import active_campaigns
from tierline.plans.scoring import feature_windows, merge_scores, resolve_identities, score_windows
from tierline.session import checkpointed
from tierline.sources.tables import Tables, as_date, read_lookback, scan_range

REVIEWED_SCORES = TI.SCORE_COLUMNS + ("total_score",)
OUTCOME_END = dt.date(2026, 3, 21)
OUTCOME_DAYS = 7
#: Weight of the squared coefficients in the propensity model's loss, times two.
PENALTY = 0.01


# ---------------------------------------------------------------- categories and domains

def category_cooccurrence_of(totals: DataFrame) -> DataFrame:
    """Users of each pair of categories from ``(user_key, category)`` rows; all pairs are listed."""
    users = totals.groupBy("user_key").agg(*[F.max(F.col("category") == c).alias(c) for c in CATEGORIES])
    pairs = [F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"),
                      F.count_if(a).alias("users_a"), F.count_if(b).alias("users_b"),
                      F.count_if(F.col(a) & F.col(b)).alias("users_both"))
             for a, b in combinations(sorted(CATEGORIES), 2)]
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    return users.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs")).withColumn(
        "overlap", F.try_divide("users_both", either))


def category_cooccurrence(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """Users per pair of interest categories in the look-back window."""
    t = Tables(spark, root)
    domains = X.category_domains(X.clean_rule_lists(t.url_lists))
    return category_cooccurrence_of(X.daily_category_visits(read_lookback(t.click_log, end, days), domains))


def suggest_list_domains_of(clicks: DataFrame, url_lists: DataFrame, min_members: int = 5) -> DataFrame:
    """Unlisted domains with ``min_members`` visitors or more among a category's users, and their lift.

    Lift compares the domain's share of the category's users with its share of
    all users.  Each user and domain counts once, however many clicks there are.
    """
    rules = X.clean_rule_lists(url_lists)
    visits = checkpointed(X.enrich_domains(X.pseudonymize(clicks)).select("user_key", "domain").distinct())
    is_member = [F.max(F.coalesce(F.col("category") == c, F.lit(False))).alias(c) for c in CATEGORIES]
    users = checkpointed(visits.join(X.category_domains(rules), "domain", "left").groupBy("user_key").agg(*is_member))
    everyone = users.agg(F.count("*").alias("n_users"), *[F.count_if(c).alias(f"all_{c}") for c in CATEGORIES])
    listed = rules.select(F.col("entry").alias("domain")).distinct()
    per_domain = (visits.where(F.col("domain") != "").join(listed, "domain", "left_anti").join(users, "user_key")
                  .groupBy("domain").agg(F.count("*").alias("visitors"), *[F.count_if(c).alias(c) for c in CATEGORIES]))
    # everyone is a single row
    found = per_domain.crossJoin(F.broadcast(everyone)).select("domain", "visitors", "n_users", F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("members"), F.col(f"all_{c}").alias("all_members"))
        for c in CATEGORIES])))
    return found.where((F.col("members") >= min_members) & (F.col("members") > 0)).select(
        "category", "domain", "members", "visitors",
        ((F.col("members") / F.col("all_members")) / (F.col("visitors") / F.col("n_users"))).alias("lift"))


def suggest_list_domains(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                         min_members: int = 5) -> DataFrame:
    """Candidates for the hand-kept category lists from the look-back window."""
    t = Tables(spark, root)
    return suggest_list_domains_of(read_lookback(t.click_log, end, days), t.url_lists, min_members)


# ---------------------------------------------------------------- lookups

def lookup_gaps_of(metrics: DataFrame, region_log: DataFrame, hw_codes: DataFrame, model_classes: DataFrame,
                   districts: DataFrame) -> DataFrame:
    """Logged values without a row in their lookup, with the users that have them and the last day."""
    codes = X.pseudonymize(metrics).select("user_key", "event_date", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).cast("long").alias("code"))
        for kind, c in (("model", "hw_class"), ("cpu", "cpu"), ("screen", "screen"))])))
    codes = codes.where(F.col("code").isNotNull())
    unknown = codes.join(hw_codes.select("kind", "code").distinct(), ["kind", "code"], "left_anti")
    labels = hw_codes.where((F.col("kind") == "model") & F.col("label").isNotNull()).select("kind", "code", "label").distinct()
    classes = model_classes.select(F.col("model").alias("label")).distinct()
    unclassed = codes.join(labels.join(classes, "label", "left_anti"), ["kind", "code"])
    places = X.user_regions(region_log).where(F.col("location").isNotNull())
    nowhere = places.join(districts.select(F.col("district_id").alias("location")).distinct(), "location", "left_anti")
    gaps = [unknown.select("kind", F.col("code").cast("string").alias("value"), "user_key", "event_date"),
            unclassed.select(F.lit("model_class").alias("kind"), F.col("label").alias("value"), "user_key", "event_date"),
            nowhere.select(F.lit("district").alias("kind"), F.col("location").cast("string").alias("value"), "user_key",
                           "event_date")]
    return gaps[0].union(gaps[1]).union(gaps[2]).groupBy("kind", "value").agg(
        F.count_distinct("user_key").alias("users"), F.max("event_date").alias("last_seen"))


def lookup_gaps(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """Values of the look-back window that the dictionaries lack."""
    t = Tables(spark, root)
    return lookup_gaps_of(read_lookback(t.device_metrics, end, days), read_lookback(t.region_log, end, days),
                          t.hw_codes, t.model_classes, t.districts)


def geocode_cache_hit_rate_of(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Per day: points, those that the addresses of earlier days answer, and places left to geocode.

    Only places that come again on a later day can be answered, so only those
    are geocoded here.
    """
    places = G.rounded(points).groupBy("lat", "lon", "event_date").agg(F.count("*").alias("n"))
    first = F.min("event_date").over(Window.partitionBy("lat", "lon"))
    places = checkpointed(places.withColumn("again", F.col("event_date") > first))
    cached = G.geocode_hierarchy(places.where("again"), areas).where(F.col("address") != ABROAD).select(
        "lat", "lon", F.lit(True).alias("cached"))
    hit = F.col("again") & F.coalesce("cached", F.lit(False))
    return places.join(cached, ["lat", "lon"], "left").groupBy("event_date").agg(
        F.sum("n").alias("points"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("hits"),
        F.count_if(~hit).alias("to_geocode")).select(
        "event_date", "points", "hits", (F.col("hits") / F.col("points")).alias("hit_rate"), "to_geocode")


def geocode_cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's logged positions that the address cache answers."""
    t = Tables(spark, root)
    return geocode_cache_hit_rate_of(t.position_log, t.admin_areas)


# ---------------------------------------------------------------- audiences

def audience_churn_of(before: DataFrame, after: DataFrame, campaigns, first, second) -> DataFrame:
    """Browser ids that enter, leave and stay in each campaign's audience between two days' predictions."""
    days = [{c.name for c in active_campaigns(campaigns, day)} for day in (first, second)]
    rows = [(c.name, c.category_id, c.target, *(c.name in names for names in days)) for c in campaigns]
    # campaigns are configuration: a handful of rows
    listed = before.sparkSession.createDataFrame(
        [r for r in rows if r[3] or r[4]],
        "campaign STRING, category_id INT, income INT, runs_before BOOLEAN, runs_after BOOLEAN")
    ids = (before.select("browser_id", "income", F.lit(True).alias("was"), F.lit(False).alias("is"))
           .unionByName(after.select("browser_id", "income", F.lit(False).alias("was"), F.lit(True).alias("is")))
           .groupBy("income", "browser_id").agg(F.max("was").alias("was"), F.max("is").alias("is")))
    per_tier = ids.groupBy("income").agg(
        F.count_if("was").alias("n_was"), F.count_if("is").alias("n_is"),
        F.count_if(F.col("was") & F.col("is")).alias("n_both"))
    size = lambda n, *runs: F.when(F.expr(" AND ".join(runs)), F.coalesce(n, F.lit(0))).otherwise(0).cast("long")
    sized = listed.join(per_tier, "income", "left").select(
        "campaign", "category_id", size("n_was", "runs_before").alias("size_before"),
        size("n_is", "runs_after").alias("size_after"), size("n_both", "runs_before", "runs_after").alias("stayed"))
    return sized.select("campaign", "category_id", "size_before", "size_after",
                        (F.col("size_after") - F.col("stayed")).alias("entered"),
                        (F.col("size_before") - F.col("stayed")).alias("exited"), "stayed")


def audience_churn(spark: SparkSession, root: str, first=DEFAULT_END - dt.timedelta(days=1), second=DEFAULT_END,
                   days: int = DEFAULT_DAYS, campaigns=None, card: Scorecard = Scorecard()) -> DataFrame:
    """How much of each campaign's audience is replaced between two daily runs."""
    ids = Tables(spark, root).browser_map
    before, after = (resolve_identities(scores, ids)
                     for scores in score_windows(spark, root, [(first, days), (second, days)], card))
    return audience_churn_of(before, after, default_campaigns() if campaigns is None else campaigns, first, second)


# ---------------------------------------------------------------- scorecard

def score_spread(scores: DataFrame) -> DataFrame:
    """Users, mean and population standard deviation of each score column; no rows without users."""
    spread = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("users"), F.avg(c).alias("mean_score"),
                       F.stddev_pop(c).alias("sd_score")) for c in REVIEWED_SCORES]
    return scores.agg(F.array(*spread).alias("spread")).select(F.inline("spread")).where("users > 0")


def score_drift(spark: SparkSession, root: str, first="2026-03-20", last=DEFAULT_END, days: int = DEFAULT_DAYS,
                card: Scorecard = Scorecard()) -> DataFrame:
    """Mean and spread of each score column for every as-of date in ``[first, last]``."""
    first, last = as_date(first), as_date(last)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    out = spark.createDataFrame([], "as_of DATE, column_name STRING, users LONG, mean_score DOUBLE, sd_score DOUBLE")
    for day, features in zip(dates, feature_windows(spark, root, [(d, days) for d in dates], card)):
        scores = TI.total_and_eligibility(merge_scores(features))
        out = out.unionByName(score_spread(scores).withColumn("as_of", F.lit(day)))
    return out


def _with_outcome(scores: DataFrame, spark: SparkSession, root: str, first, last) -> DataFrame:
    """Scored users and whether they pay online in ``[first, last]`` (``buys``)."""
    t = Tables(spark, root)
    patterns = X.payment_patterns(X.clean_rule_lists(t.url_lists))
    buyers = X.payment_counts(scan_range(t.click_log, first, last), patterns).select("user_key").distinct()
    return scores.join(buyers.withColumn("buys", F.lit(True)), "user_key", "left").withColumn(
        "buys", F.coalesce("buys", F.lit(False)))


def separation_of(scored: DataFrame, columns=REVIEWED_SCORES) -> DataFrame:
    """For each score, the share of (buyer, other) pairs in which the buyer's is higher; ties count half.

    Users are counted per distinct value first.  Rule-based scores have few
    values, so the running sums are over small tables.
    """
    values = scored.select("buys", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = values.groupBy("column_name", "value").agg(F.count_if("buys").alias("b"), F.count_if(~F.col("buys")).alias("o"))
    below = F.sum("o").over(Window.partitionBy("column_name").orderBy("value")) - F.col("o")
    sums = counts.withColumn("won", F.col("b") * (below + F.col("o") / 2)).groupBy("column_name").agg(
        F.sum("b").alias("buyers"), F.sum("o").alias("others"), F.sum("won").alias("won"))
    names = scored.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(sums, "column_name", "left").select(
        "column_name", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("others", F.lit(0)).cast("long").alias("others"),
        F.try_divide("won", F.col("buyers").cast("double") * F.col("others")).alias("auc"))


def validate_scorecard(spark: SparkSession, root: str, end=OUTCOME_END, days: int = DEFAULT_DAYS,
                       outcome_days: int = OUTCOME_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """How well each score of ``end`` separates the users who pay in the days after it."""
    end = as_date(end)
    features, = feature_windows(spark, root, [(end, days)], card)
    scores = TI.total_and_eligibility(merge_scores(features))
    return separation_of(_with_outcome(scores, spark, root, end + dt.timedelta(days=1),
                                       end + dt.timedelta(days=outcome_days)))


def propensity_of(training: DataFrame, current: DataFrame, columns=TI.SCORE_COLUMNS) -> DataFrame:
    """Probability that each current user pays, by logistic regression on the scores of ``training``.

    If all training users pay, it is 1; if none does, 0; without training users, null.
    """
    training = checkpointed(training.select("buys", *columns))  # the fit reads it many times
    n, buyers = training.agg(F.count("*"), F.count_if("buys")).first()
    if buyers in (0, n):
        return current.select("user_key", F.lit(buyers / n if n else None).cast("double").alias("probability"))
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features")
    model = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-10, maxIter=500).fit(
        vectors.transform(training.withColumn("label", F.col("buys").cast("double"))))
    return model.transform(vectors.transform(current)).select(
        "user_key", vector_to_array("probability")[1].alias("probability"))


def purchase_propensity(spark: SparkSession, root: str, trained=OUTCOME_END, end=DEFAULT_END,
                        days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """How likely each user of ``end`` pays online soon, learned from the scores of ``trained`` and what followed."""
    trained, end = as_date(trained), as_date(end)
    then, now = (merge_scores(f) for f in feature_windows(spark, root, [(trained, days), (end, days)], card))
    return propensity_of(_with_outcome(then, spark, root, trained + dt.timedelta(days=1), end), now)
