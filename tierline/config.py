"""The default scorecard and run settings.

Every rule of the scoring model is plain data here so that a job can be rerun
with another scorecard by passing a different value.  Scores are doubles;
labels and codes are the integer or string values found in the raw logs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Interest categories, in the order their score columns appear.
CATEGORIES = ("airline", "luxury", "resort", "hotel", "tour", "shopping")

# The rule-list names in url_lists that are not category domain lists.
BLOCKED_HOSTS_LIST = "blocked_hosts"
PAYMENT_PATTERNS_LIST = "payment_success"

# Second-level labels that make a registered domain three labels long
# (``shop.com.test`` rather than ``com.test``).
SECOND_LEVEL_SUFFIXES = ("com", "net", "org", "co")

# Category tier -> score (tier 0 is the lowest non-empty interest).
CATEGORY_TIER_SCORES = {0: 1.0, 1: 2.0, 2: 3.8, 3: 5.0}

# Percentile fractions that cut a population into tiers 0..3.
TIER_FRACTIONS = (0.35, 0.80, 0.92)

# Optional outlier rule: totals at or above this percentile drop to tier 0.
OUTLIER_FRACTION = 0.995

# Older scoring path: a category is active when one day reaches this count.
DAILY_THRESHOLDS = {"airline": 15, "luxury": 10, "resort": 8,
                    "hotel": 10, "tour": 8, "shopping": 20}

# Demographic label -> score.  Gender: -1 unknown, 0 female, 1 male.
GENDER_SCORES = {-1: 0.0, 0: 5.0, 1: 4.0}
# Age band: -1 unknown, 0: 0-14, 1: 15-17, 2: 18-25, 3: 26-35, 4: 36-45,
# 5: 46-55, 6: over 55.
AGE_SCORES = {-1: 0.0, 0: 1.0, 1: 1.0, 2: 2.0, 3: 4.5, 4: 5.0, 5: 3.5, 6: 1.0}

# Device score by operating system for phones and Macs.
DEVICE_OS_SCORES = {"ios": 4.0, "android": 3.5, "winphone": 3.0, "macos": 5.0}
# Operating systems scored by their CPU family (else by hardware class).
CPU_SCORED_OS = ("windows", "linux")

# Intel processor families, checked in this order; each pattern matches
# anywhere in the CPU string, ignoring case.
INTEL_FAMILY_SCORES = (
    ("i9[0-9-]+", 5.0),
    ("i7[0-9-]+", 5.0),
    ("E[0-9-]+", 5.0),
    ("i5[0-9-]+", 3.5),
    ("i3[0-9-]+U", 3.5),
    ("m[0-9-]+", 3.5),
    ("i3[0-9-]+", 2.0),
    ("J[0-9-]+", 2.0),
    ("N[0-9-]+", 2.0),
    ("G[0-9-]+", 1.0),
)

# Raw hardware class of a device model -> score.
HARDWARE_CLASS_SCORES = {14115: 2.0, 14118: 3.5, 14119: 4.5}

# Stand-alone operating-system score (a separate, dormant scorecard).
OS_SCORES = {"unknown": 0.0, "ios": 4.5, "android": 3.5, "winphone": 3.0,
             "macos": 5.0, "windows": 3.2, "linux": 4.0}

# RAM band scores: (upper bound in MB, score), first band that holds; else.
RAM_SCORE_BANDS = ((512, 1.0), (1024, 1.5), (2048, 2.0), (3072, 2.5),
                   (4096, 3.0), (8192, 4.0))
RAM_SCORE_ELSE = 5.0
# Screen band scores: (max width, max height, score), first that holds; else.
SCREEN_SCORE_BANDS = ((1024, 768, 1.0), (1280, 1024, 2.0), (1366, 768, 3.0),
                      (1600, 900, 3.5))
SCREEN_SCORE_ELSE = 4.5

# Device price model, in VND.
RAM_PRICE_BANDS = ((512, 100_000), (1024, 200_000), (2048, 410_000),
                   (3072, 500_000), (4096, 790_000), (8192, 1_450_000))
RAM_PRICE_ELSE = 3_250_000
SCREEN_PRICE_BANDS = ((1024, 768, 10_000), (1280, 1024, 1_460_000),
                      (1366, 768, 1_750_000), (1600, 900, 1_990_000))
SCREEN_PRICE_ELSE = 2_650_000

# Location scores.  The five major cities, lower-cased.
MAJOR_CITIES = ("bảo long", "ngọc sơn", "vĩnh hà", "an khánh", "phú giang")
MAJOR_CITY_SCORE = 5.0
OTHER_PLACE_SCORE = 1.0
ABROAD_SCORE = 1.5
TOWN_SCORE = 3.5
TOWN_PREFIX = "thị xã "
ABROAD = "abroad"
# Travel score by number of provinces visited: 1 -> 0, 2 -> 4, 3+ -> 5.
TRAVEL_SCORES = ((1, 0.0), (2, 4.0))
TRAVEL_SCORE_MANY = 5.0
# Geocoded traveller score: 5 when points fall in more than 2 provinces.
TRAVELLER_MIN_PROVINCES = 3
TRAVELLER_SCORE = 5.0

# Payment: any checkout success in the window.
PAYMENT_SCORE = 5.0

# Workstation rule: share of requests in hours 8..19 above the threshold.
WORK_HOURS = (8, 19)
WORKSTATION_THRESHOLD = 0.96

# Notebook tiering with fixed total-score cuts.
FIXED_CUTS = (9.5, 13.0, 15.5)

# National bounding box (edges inside).
LAT_RANGE = (8.33, 23.4)
LON_RANGE = (102.074, 110.001)
# Geocoding limits, in planar degrees.
PROVINCE_MAX_DISTANCE = 0.5
POLYGON_MAX_DISTANCE = 0.5
NEAREST_MAX_DISTANCE = 0.3
NEAREST_K = 10
COORD_DECIMALS = 5

# Earlier scorecard (binary category activity and older label maps).
EARLIER_AGE_SCORES = {-1: 0.0, 0: 1.0, 1: 1.0, 2: 2.0, 3: 5.0, 4: 5.0,
                      5: 5.0, 6: 1.0}
EARLIER_GENDER_SCORES = {-1: 0.0, 0: 5.0, 1: 4.0}
EARLIER_OS_SCORES = {"macos": 5.0, "ios": 4.5, "android": 4.0,
                     "windows": 3.5}
EARLIER_ACTIVE_SCORES = {"airline": 5.0, "luxury": 5.0, "resort": 5.0,
                         "hotel": 4.0, "tour": 4.0, "shopping": 3.0}

# Default run dates: the reporting day and look-back windows.
DEFAULT_END = dt.date(2026, 3, 28)
DEFAULT_DAYS = 13
RANGE_DAYS = 14


@dataclass(frozen=True)
class Campaign:
    """One advertising audience: users of ``target`` tier tagged ``category_id``."""

    target: int
    category_id: int
    end_date: dt.date
    name: str


def default_campaigns(end_date: dt.date = dt.date(2026, 12, 31)) -> tuple:
    """The four permanent audiences, one per income tier."""
    ids = {0: 14115, 1: 14118, 2: 14119, 3: 13993}
    return tuple(Campaign(tier, cid, end_date, f"Permanent#{cid}")
                 for tier, cid in ids.items())


@dataclass(frozen=True)
class Window:
    """An inclusive look-back window of ``days`` days ending on ``end``."""

    end: dt.date = DEFAULT_END
    days: int = DEFAULT_DAYS

    @property
    def start(self) -> dt.date:
        return self.end - dt.timedelta(days=self.days - 1)


@dataclass(frozen=True)
class Scorecard:
    """All rules of the daily income model, with the defaults above."""

    tier_fractions: tuple = TIER_FRACTIONS
    category_tier_scores: dict = field(default_factory=lambda: dict(CATEGORY_TIER_SCORES))
    gender_scores: dict = field(default_factory=lambda: dict(GENDER_SCORES))
    age_scores: dict = field(default_factory=lambda: dict(AGE_SCORES))
    major_cities: tuple = MAJOR_CITIES
    workstation_threshold: float = WORKSTATION_THRESHOLD
    work_hours: tuple = WORK_HOURS
    payment_score: float = PAYMENT_SCORE
    demote_outliers: bool = False
