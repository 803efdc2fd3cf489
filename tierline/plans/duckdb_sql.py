"""Shared DuckDB SQL fragments for the reference SQL of the reports.

Several jobs carry a plain-SQL statement of what they return; the tests run
it on DuckDB over the same Parquet tables (registered as views under their
table names) and compare it with the Spark result.  These fragments keep
those statements short.

``user_keys_cte`` spells out XXH64 (seed 42) in SQL so the statements name
users by the same key as Spark's ``xxhash64``.  It covers ids of up to 31
ASCII bytes, which is what browser ids are (24 hex characters, or empty).
"""

from __future__ import annotations

# XXH64 primes.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261
_M = "18446744073709551616::UHUGEINT"


def _mul(a, b):
    return f"(({a})::UHUGEINT * ({b})::UHUGEINT % {_M})::UBIGINT"


def _add(a, b):
    return f"((({a})::UHUGEINT + ({b})::UHUGEINT) % {_M})::UBIGINT"


def _rotl(x, r):
    return (f"(((({x})::UHUGEINT * {2 ** r}::UHUGEINT) % {_M})"
            f" + (({x})::UBIGINT // {2 ** (64 - r)}::UBIGINT))::UBIGINT")


def _xor(a, b):
    return f"xor(({a})::UBIGINT, ({b})::UBIGINT)"


def _shr(a, r):
    return f"(({a})::UBIGINT // {2 ** r}::UBIGINT)"


def _byte(i):
    return f"ascii(substr(s, ({i})::BIGINT, 1))::UBIGINT"


def _read(pos, n):
    return "(" + " + ".join(f"{_byte(f'({pos})+{j}')} * {2 ** (8 * j)}::UBIGINT"
                            for j in range(n)) + ")"


def user_keys_cte(source_sql: str) -> str:
    """CTEs ending in ``user_keys(user_id, user_key)`` for the ids of ``source_sql``.

    ``source_sql`` must return one column named ``user_id``.
    """
    k = _mul(_rotl(_mul(_read("1 + 8*i", 8), _P2), 31), _P1)
    step8 = _add(_mul(_rotl(_xor("h", k), 27), _P1), _P4)
    step4 = _add(_mul(_rotl(_xor("h", _mul(_read("8*(n//8) + 1", 4), _P1)), 23), _P2), _P3)
    step1 = _mul(_rotl(_xor("h", _mul(_byte("i"), _P5)), 11), _P1)
    return f"""xxa AS (SELECT DISTINCT user_id AS s, strlen(user_id) AS n FROM ({source_sql})),
xxb AS (SELECT s, n, list_reduce(range(0, n // 8)::UBIGINT[], lambda h, i: {step8},
        ({42 + _P5}::UHUGEINT + n::UHUGEINT)::UBIGINT) AS h FROM xxa),
xxc AS (SELECT s, n, CASE WHEN n % 8 >= 4 THEN {step4} ELSE h END AS h FROM xxb),
xxd AS (SELECT s, list_reduce(range(8 * (n // 8) + CASE WHEN n % 8 >= 4 THEN 4 ELSE 0 END + 1,
        n + 1)::UBIGINT[], lambda h, i: {step1}, h) AS h FROM xxc),
xxe AS (SELECT s, {_mul(_xor('h', _shr('h', 33)), _P2)} AS h FROM xxd),
xxf AS (SELECT s, {_mul(_xor('h', _shr('h', 29)), _P3)} AS h FROM xxe),
xxg AS (SELECT s, {_xor('h', _shr('h', 32))} AS h FROM xxf),
user_keys AS (SELECT s AS user_id, (h::HUGEINT - CASE WHEN h >= 9223372036854775808::UBIGINT
        THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS user_key FROM xxg)"""


# Host, host without www. and registered domain of click_log.request.
CLICKS_ENRICHED_CTE = r"""clicks_h AS (
  SELECT *, CASE WHEN request IS NOT NULL THEN
      regexp_extract(request, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#: ]*)', 1) END AS host
  FROM click_log),
clicks_e AS (
  SELECT *,
    CASE WHEN starts_with(host, 'www.') THEN substr(host, 5) ELSE host END AS host_nowww,
    CASE WHEN len(string_split(host, '.')) >= 2
              AND string_split(host, '.')[-2] IN ('com', 'net', 'org', 'co')
         THEN array_to_string(string_split(host, '.')[-3:], '.')
         ELSE array_to_string(string_split(host, '.')[-2:], '.') END AS domain
  FROM clicks_h)"""

# Distinct non-empty rule-list entries per list.
RULES_CTE = """rules AS (SELECT DISTINCT list_name, entry FROM url_lists WHERE entry <> '')"""

CATEGORY_LIST = "('airline', 'luxury', 'resort', 'hotel', 'tour', 'shopping')"

MAJOR_CITY_LIST = "('bảo long', 'ngọc sơn', 'vĩnh hà', 'an khánh', 'phú giang')"

RAW_USERS = """SELECT user_id FROM click_log UNION SELECT user_id FROM device_metrics
  UNION SELECT user_id FROM region_log UNION SELECT user_id FROM demography"""


def _d(day) -> str:
    return f"DATE '{day.isoformat()}'"


def window_extract_ctes(start, end, users_sql: str = RAW_USERS) -> str:
    """CTEs for the window's extracts: visits, pay_rows, hist, demo_rows, devices, regions."""
    s, e = _d(start), _d(end)
    return f"""{user_keys_cte(users_sql)},
{CLICKS_ENRICHED_CTE},
{RULES_CTE},
clicks_w AS (SELECT c.*, k.user_key FROM clicks_e c JOIN user_keys k USING (user_id)
  WHERE c.event_date BETWEEN {s} AND {e}),
visits AS (SELECT c.user_key, c.event_date, r.list_name AS category, count(*) AS count
  FROM clicks_w c JOIN rules r ON r.entry = c.domain AND r.list_name IN {CATEGORY_LIST}
  GROUP BY ALL),
pay_rows AS (SELECT c.user_key, c.event_date, count(*) AS count FROM clicks_w c
  WHERE EXISTS (SELECT 1 FROM rules r WHERE r.list_name = 'payment_success'
                AND (c.request LIKE r.entry OR c.redirect LIKE r.entry))
  GROUP BY ALL),
hist AS (SELECT user_key, event_date, ((epoch_us(event_time) % 86400000000) // 3600000000)::INT AS hour,
  count(*) AS count FROM clicks_w
  WHERE transition <> 255 AND request IS NOT NULL
    AND host_nowww NOT IN (SELECT entry FROM rules WHERE list_name = 'blocked_hosts')
  GROUP BY ALL),
demo_rows AS (SELECT DISTINCT k.user_key, d.event_date, d.gender, d.age FROM demography d
  JOIN user_keys k USING (user_id) WHERE d.event_date BETWEEN {s} AND {e}),
devices AS (SELECT DISTINCT d.event_date, k.user_key, d.os_name, d.sys_ram_mb, m.label AS hw_class,
    c.label AS cpu, sc.width AS screen_width, sc.height AS screen_height
  FROM device_metrics d JOIN user_keys k USING (user_id)
  LEFT JOIN hw_codes m ON m.kind = 'model' AND m.code = d.hw_class
  LEFT JOIN hw_codes c ON c.kind = 'cpu' AND c.code = d.cpu
  LEFT JOIN hw_codes sc ON sc.kind = 'screen' AND sc.code = d.screen
  WHERE d.event_date BETWEEN {s} AND {e}),
region_paths AS (SELECT DISTINCT k.user_key, r.event_date, r.regions FROM region_log r
  JOIN user_keys k USING (user_id)
  WHERE len(r.regions) >= 2 AND r.event_date BETWEEN {s} AND {e}),
regions AS (SELECT user_key, event_date, regions[-2] AS location,
  substr(regions[-2]::VARCHAR, 2, 3) AS province FROM region_paths)"""


INTEL_FAMILY_CASE = """CASE WHEN lower(cpu) LIKE '%intel%' THEN CASE
    WHEN regexp_matches(cpu, '(?i)i9[0-9-]+') THEN 5.0
    WHEN regexp_matches(cpu, '(?i)i7[0-9-]+') THEN 5.0
    WHEN regexp_matches(cpu, '(?i)E[0-9-]+') THEN 5.0
    WHEN regexp_matches(cpu, '(?i)i5[0-9-]+') THEN 3.5
    WHEN regexp_matches(cpu, '(?i)i3[0-9-]+U') THEN 3.5
    WHEN regexp_matches(cpu, '(?i)m[0-9-]+') THEN 3.5
    WHEN regexp_matches(cpu, '(?i)i3[0-9-]+') THEN 2.0
    WHEN regexp_matches(cpu, '(?i)J[0-9-]+') THEN 2.0
    WHEN regexp_matches(cpu, '(?i)N[0-9-]+') THEN 2.0
    WHEN regexp_matches(cpu, '(?i)G[0-9-]+') THEN 1.0 END END"""

REGION_DIM_CTE = rf"""region_dim AS (SELECT district_id,
    regexp_replace(lower(district_name), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS district_name,
    regexp_replace(lower(province_name), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS province_name
  FROM districts),
region_addr AS (SELECT district_id, district_name, province_name,
    CASE WHEN province_name IN {MAJOR_CITY_LIST} THEN province_name ELSE district_name END AS address
  FROM region_dim)"""

CATALOG_CTE = """catalog AS (SELECT model, max(CASE raw_cate WHEN 14115 THEN 2.0 WHEN 14118 THEN 3.5
    WHEN 14119 THEN 4.5 END) AS class_score FROM model_classes GROUP BY model)"""


def feature_ctes(end) -> str:
    """Per-user features over the window CTEs: affinity, payment, workstation,
    demography, device and location scores."""
    e = _d(end)
    return f"""totals AS (SELECT user_key, category, sum(count) AS total FROM visits GROUP BY ALL),
ccuts AS (SELECT category, quantile_cont(total::DOUBLE, 0.35) AS c1, quantile_cont(total::DOUBLE, 0.80) AS c2,
  quantile_cont(total::DOUBLE, 0.92) AS c3 FROM totals GROUP BY category),
affinity AS (SELECT t.user_key, t.category, t.total,
  ((t.total > c1)::INT + (t.total > c2)::INT + (t.total > c3)::INT) AS tier
  FROM totals t JOIN ccuts USING (category)),
affinity_s AS (SELECT *, (CASE tier WHEN 0 THEN 1.0 WHEN 1 THEN 2.0 WHEN 2 THEN 3.8 ELSE 5.0 END)::DOUBLE AS score
  FROM affinity),
pay AS (SELECT DISTINCT user_key, 5.0 AS payment_score FROM pay_rows),
work AS (SELECT user_key, sum(CASE WHEN hour BETWEEN 8 AND 19 THEN count ELSE 0 END) / sum(count) AS work_share
  FROM hist GROUP BY user_key HAVING sum(count) > 0),
workf AS (SELECT user_key, work_share, work_share > 0.96 AS work_station FROM work),
demo AS (SELECT user_key,
    max(CASE gender WHEN -1 THEN 0.0 WHEN 0 THEN 5.0 WHEN 1 THEN 4.0 ELSE 0.0 END) AS gender_score,
    max(CASE age WHEN -1 THEN 0.0 WHEN 0 THEN 1.0 WHEN 1 THEN 1.0 WHEN 2 THEN 2.0 WHEN 3 THEN 4.5
        WHEN 4 THEN 5.0 WHEN 5 THEN 3.5 WHEN 6 THEN 1.0 ELSE 0.0 END) AS age_score
  FROM demo_rows WHERE event_date = {e} GROUP BY user_key),
{CATALOG_CTE},
dev_rows AS (SELECT d.*, CASE
    WHEN os_name = 'ios' THEN 4.0 WHEN os_name = 'android' THEN 3.5 WHEN os_name = 'winphone' THEN 3.0
    WHEN os_name = 'macos' THEN 5.0
    WHEN os_name IN ('windows', 'linux') THEN coalesce({INTEL_FAMILY_CASE}, cat.class_score, 0.0)
    ELSE 0.0 END AS device_score
  FROM devices d LEFT JOIN catalog cat ON cat.model = d.hw_class),
dev AS (SELECT user_key, max(device_score) AS device_score FROM dev_rows GROUP BY user_key),
{REGION_DIM_CTE},
kept AS (SELECT user_key, province, event_date, location FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key, province ORDER BY event_date DESC, location) AS rn
    FROM regions) WHERE rn = 1),
loc AS (SELECT k.user_key, avg(CASE WHEN a.address IN {MAJOR_CITY_LIST} THEN 5.0 ELSE 1.0 END) AS address_score,
    count(*) AS n_provinces FROM kept k LEFT JOIN region_addr a ON a.district_id = k.location
  GROUP BY k.user_key),
locs AS (SELECT *, CASE n_provinces WHEN 1 THEN 0.0 WHEN 2 THEN 4.0 ELSE 5.0 END AS travel_score FROM loc)"""


SCORE_CTE = """score_users AS (SELECT user_key FROM affinity_s UNION SELECT user_key FROM pay
  UNION SELECT user_key FROM workf UNION SELECT user_key FROM demo UNION SELECT user_key FROM dev
  UNION SELECT user_key FROM locs),
cat_wide AS (SELECT user_key,
    max(CASE WHEN category = 'airline' THEN score END) AS airline_score,
    max(CASE WHEN category = 'luxury' THEN score END) AS luxury_score,
    max(CASE WHEN category = 'resort' THEN score END) AS resort_score,
    max(CASE WHEN category = 'hotel' THEN score END) AS hotel_score,
    max(CASE WHEN category = 'tour' THEN score END) AS tour_score,
    max(CASE WHEN category = 'shopping' THEN score END) AS shopping_score
  FROM affinity_s GROUP BY user_key),
wide AS (SELECT u.user_key, coalesce(w.work_station, false) AS work_station,
    coalesce(p.payment_score, 0.0)::DOUBLE AS payment_score,
    coalesce(d.gender_score, 0.0)::DOUBLE AS gender_score, coalesce(d.age_score, 0.0)::DOUBLE AS age_score,
    coalesce(v.device_score, 0.0)::DOUBLE AS device_score,
    coalesce(l.address_score, 0.0)::DOUBLE AS address_score, coalesce(l.travel_score, 0.0)::DOUBLE AS travel_score,
    coalesce(c.airline_score, 0.0)::DOUBLE AS airline_score, coalesce(c.luxury_score, 0.0)::DOUBLE AS luxury_score,
    coalesce(c.resort_score, 0.0)::DOUBLE AS resort_score, coalesce(c.hotel_score, 0.0)::DOUBLE AS hotel_score,
    coalesce(c.tour_score, 0.0)::DOUBLE AS tour_score, coalesce(c.shopping_score, 0.0)::DOUBLE AS shopping_score
  FROM score_users u LEFT JOIN workf w USING (user_key) LEFT JOIN pay p USING (user_key)
  LEFT JOIN demo d USING (user_key) LEFT JOIN dev v USING (user_key) LEFT JOIN locs l USING (user_key)
  LEFT JOIN cat_wide c USING (user_key)),
totalled AS (SELECT *, (airline_score + resort_score + hotel_score + tour_score) > 0 AS booking,
    round(payment_score + gender_score + age_score + device_score + address_score + travel_score
      + airline_score + luxury_score + resort_score + hotel_score + tour_score + shopping_score, 6) AS total_score
  FROM wide),
flagged AS (SELECT *, total_score > 0 AND NOT (work_station AND booking AND payment_score = 0) AS eligible
  FROM totalled),
icuts AS (SELECT round(quantile_cont(total_score, 0.35), 6) AS c1, round(quantile_cont(total_score, 0.80), 6) AS c2,
    round(quantile_cont(total_score, 0.92), 6) AS c3 FROM flagged WHERE eligible),
scores AS (SELECT f.*, CASE WHEN eligible THEN coalesce((total_score > c1)::INT, 0)
    + coalesce((total_score > c2)::INT, 0) + coalesce((total_score > c3)::INT, 0) ELSE 0 END AS income
  FROM flagged f CROSS JOIN icuts)"""


def scoring_ctes(end, days: int) -> str:
    """All CTEs up to ``scores``: the full score table with ``eligible``."""
    import datetime as _dt
    start = end - _dt.timedelta(days=days - 1)
    return f"{window_extract_ctes(start, end)},\n{feature_ctes(end)},\n{SCORE_CTE}"


SCORE_TABLE_SELECT = """SELECT user_key, work_station, payment_score, gender_score, age_score, device_score,
  address_score, travel_score, airline_score, luxury_score, resort_score, hotel_score, tour_score,
  shopping_score, booking, total_score, income FROM scores"""
