"""Expected results of the panel and feature queries, in DuckDB SQL."""

from rationcast.queries.shared_sql import (
    CARD_PANEL,
    HISTORY,
    PAIR_PANEL,
    REGISTER,
    parse_number_sql,
    panel_cte,
)


def _features_cte(partition_keys: str) -> str:
    return f""",
features AS (
    SELECT *,
        lag(total_qty, 1) OVER series AS lag_1, lag(total_qty, 2) OVER series AS lag_2,
        lag(total_qty, 3) OVER series AS lag_3, lag(total_qty, 6) OVER series AS lag_6,
        lag(total_qty, 12) OVER series AS lag_12,
        avg(total_qty) OVER three AS rolling_mean_3m, avg(total_qty) OVER six AS rolling_mean_6m,
        stddev_samp(total_qty) OVER three AS rolling_std_3m, stddev_samp(total_qty) OVER six AS rolling_std_6m,
        sin(2 * pi() * month(allotment_yearmonth) / 12) AS month_sin,
        cos(2 * pi() * month(allotment_yearmonth) / 12) AS month_cos,
        quarter(allotment_yearmonth)::INT AS quarter,
        (month(allotment_yearmonth) IN (10, 11))::INT AS is_festival_season,
        (month(allotment_yearmonth) IN (6, 7, 8))::INT AS is_monsoon,
        count(CASE WHEN total_qty > 0 THEN 1 END) OVER earlier AS cumulative_active_months,
        avg(total_qty) OVER earlier AS cumulative_avg_qty,
        (count(*) OVER earlier)::INT AS months_since_start,
        count(CASE WHEN total_qty > 0 THEN 1 END) OVER earlier / (count(*) OVER earlier + 1) AS activity_rate
    FROM panel
    WINDOW series AS (PARTITION BY {partition_keys} ORDER BY allotment_yearmonth),
           three AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           six AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


_CARD_FEATURES = CARD_PANEL + _features_cte("card_no")
_CARD_MONTH_COLUMNS = "card_no, allotment_yearmonth, total_qty"
_ROLLING_COLUMNS = "rolling_mean_3m, rolling_mean_6m, rolling_std_3m, rolling_std_6m"
_ACTIVITY_COLUMNS = (
    "cumulative_active_months, cumulative_avg_qty, months_since_start, activity_rate"
)
_CALENDAR_COLUMNS = "month_sin, month_cos, quarter, is_festival_season, is_monsoon"
_BASE_FEATURE_COLUMNS = f"lag_1, lag_2, lag_3, lag_6, {_ROLLING_COLUMNS}, {_CALENDAR_COLUMNS}, {_ACTIVITY_COLUMNS}"
_DEMOGRAPHIC_COLUMNS = (
    "num_members, avg_age, gender_ratio, num_children, num_adults, num_elderly"
)
_HOUSEHOLD_COLUMNS = f"{_DEMOGRAPHIC_COLUMNS}, card_type_encoded, no_of_members"

MONTHLY_CONSUMPTION = f"""{HISTORY}
SELECT card_no, m AS allotment_yearmonth, coalesce(sum(qty), 0) AS total_qty,
       count(DISTINCT txn_no) AS num_transactions, count(DISTINCT commodity_code) AS num_commodities
FROM lines WHERE card_no IS NOT NULL AND m IS NOT NULL GROUP BY ALL"""

CARD_MONTHLY_PANEL = f"{CARD_PANEL} SELECT * EXCLUDE (months_back) FROM panel"

SHOP_COMMODITY_PANEL = f"{PAIR_PANEL} SELECT * EXCLUDE (months_back) FROM panel"

CARD_LAG_FEATURES = f"""{_CARD_FEATURES}
SELECT {_CARD_MONTH_COLUMNS}, lag_1, lag_2, lag_3, lag_6, lag_12, total_qty - lag_12 AS yoy_change FROM features"""

CARD_ROLLING_FEATURES = (
    f"{_CARD_FEATURES} SELECT {_CARD_MONTH_COLUMNS}, {_ROLLING_COLUMNS} FROM features"
)

CARD_ACTIVITY_FEATURES = (
    f"{_CARD_FEATURES} SELECT {_CARD_MONTH_COLUMNS}, {_ACTIVITY_COLUMNS} FROM features"
)

SHOP_CALENDAR_FEATURES = f"""{HISTORY}{panel_cte(home_fps="shop")}{_features_cte("home_fps")}
SELECT home_fps, allotment_yearmonth, total_qty, month(allotment_yearmonth)::INT AS month,
       year(allotment_yearmonth)::INT AS year, quarter, month_sin, month_cos, is_festival_season, is_monsoon
FROM features"""

HOUSEHOLD_DEMOGRAPHICS = f"""
SELECT card_no, count(member_id) AS num_members, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
       count(*) FILTER (gender = 'Female') AS num_females, count(*) FILTER (gender = 'Male') AS num_males,
       count(*) FILTER (gender = 'Female') / nullif(count(member_id), 0) AS gender_ratio,
       count(*) FILTER (age < 18) AS num_children, count(*) FILTER (age BETWEEN 18 AND 60) AS num_adults,
       count(*) FILTER (age > 60) AS num_elderly
FROM (SELECT * REPLACE ({parse_number_sql("age")} AS age) FROM ration_members) WHERE card_no IS NOT NULL GROUP BY card_no"""

_MODEL_TABLE = f"""{_CARD_FEATURES}{REGISTER},
model_table AS (
    SELECT *, CASE card_type WHEN 'A' THEN 0 WHEN 'S' THEN 2 ELSE 1 END AS card_type_encoded
    FROM features LEFT JOIN ({HOUSEHOLD_DEMOGRAPHICS}) USING (card_no) LEFT JOIN register USING (card_no)
)"""

PANEL_WITH_HOUSEHOLDS = f"{_MODEL_TABLE} SELECT {_CARD_MONTH_COLUMNS}, card_type, {_HOUSEHOLD_COLUMNS} FROM model_table"

CARD_FEATURE_TABLE = f"{_MODEL_TABLE} SELECT {_CARD_MONTH_COLUMNS}, {_BASE_FEATURE_COLUMNS}, {_HOUSEHOLD_COLUMNS} FROM model_table"

SHOP_COMMODITY_FEATURE_TABLE = f"""{PAIR_PANEL}{_features_cte("home_fps, commodity_code")}
SELECT home_fps, commodity_code, allotment_yearmonth, total_qty, {_BASE_FEATURE_COLUMNS} FROM features"""

TRAINING_SPLIT = f"""{_MODEL_TABLE}
SELECT {_CARD_MONTH_COLUMNS}, CASE months_back WHEN 0 THEN 'test' ELSE 'train' END AS split FROM model_table
WHERE months_since_start >= 6 AND no_of_members IS NOT NULL AND num_members > 0 AND avg_age IS NOT NULL"""

SCORING_ROWS = f"""{_MODEL_TABLE}
SELECT card_no, allotment_yearmonth,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in f"{_BASE_FEATURE_COLUMNS}, {_HOUSEHOLD_COLUMNS}".split(", "))}
FROM model_table WHERE months_back = 0"""
