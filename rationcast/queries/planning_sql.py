"""Expected results of the baseline and supply planning queries, in DuckDB SQL."""

from rationcast.queries.shared_sql import (
    CARD_PANEL,
    COLD_START,
    ERROR_METRICS,
    HISTORY,
    LAST_MONTH,
    LATEST_SHOP_CTE,
    MASTER,
    NEXT_MONTH,
    PAIR_PANEL,
    REGISTER,
    THREE_MONTH_MEAN,
)

_BASELINES = f"""{CARD_PANEL},
baselines AS (
    SELECT card_no, sum(total_qty) FILTER (months_back = 0) AS actual,
           greatest(coalesce(sum(total_qty) FILTER (months_back = 1), 0), 0) AS last_value_kg,
           {THREE_MONTH_MEAN} AS rolling_mean_kg
    FROM panel GROUP BY card_no
)"""

BASELINE_FORECASTS = f"""{_BASELINES}
SELECT card_no, last_value_kg, rolling_mean_kg, {NEXT_MONTH} AS prediction_month FROM baselines"""

BASELINE_HOLDOUT_SCORES = f"""{_BASELINES}
SELECT model, count(*) AS num_rows, {ERROR_METRICS}
FROM (SELECT 'last_value' AS model, actual, last_value_kg AS predicted FROM baselines
      UNION ALL SELECT 'rolling_mean', actual, rolling_mean_kg FROM baselines)
WHERE (SELECT count(*) FROM months) >= 7 GROUP BY model"""

BASELINE_BACKTEST = f"""{CARD_PANEL},
models (model, nearest, farthest) AS (
    VALUES ('last_value', 1, 1), ('rolling_mean', 1, 3), ('historical_mean', 1, NULL), ('seasonal_naive', 12, 12)
),
outcomes AS (
    SELECT model, now.allotment_yearmonth, now.total_qty AS actual, greatest(avg(past.total_qty), 0) AS predicted
    FROM panel now JOIN panel past USING (card_no)
    JOIN models ON past.months_back - now.months_back BETWEEN nearest AND coalesce(farthest, past.months_back)
    GROUP BY model, card_no, now.allotment_yearmonth, now.total_qty
)
SELECT model, allotment_yearmonth, count(*) AS num_rows, {ERROR_METRICS} FROM outcomes GROUP BY model, allotment_yearmonth"""

RECURSIVE_BASELINE_FORECAST = f"""
WITH RECURSIVE steps AS (
    ({PAIR_PANEL}
     SELECT home_fps, commodity_code, 0 AS horizon, list(total_qty ORDER BY months_back) AS newest_first,
            {LAST_MONTH} AS last_m
     FROM panel GROUP BY home_fps, commodity_code)
    UNION ALL
    SELECT home_fps, commodity_code, horizon + 1,
           list_prepend(greatest(list_avg(newest_first[1:3]), 0), newest_first), last_m
    FROM steps WHERE horizon < 6
)
SELECT home_fps, commodity_code, horizon, newest_first[1] AS predicted_qty_kg,
       strftime(last_m + to_months(horizon), '%Y-%m') AS prediction_month
FROM steps WHERE horizon > 0"""

SHOP_DEMAND_BASELINE = f"""{_BASELINES}{REGISTER}{LATEST_SHOP_CTE}
SELECT coalesce(home_fps, 'UNKNOWN') AS home_fps, sum(rolling_mean_kg) AS total_qty_kg, count(*) AS num_cards,
       avg(rolling_mean_kg) AS avg_per_card, {NEXT_MONTH} AS prediction_month
FROM baselines LEFT JOIN types USING (card_no) LEFT JOIN latest_shop USING (card_no) GROUP BY 1"""

PROCUREMENT_PLAN = f"""{COLD_START},
in_use AS (
    SELECT card_no, {THREE_MONTH_MEAN} AS worth, min(months_back) FILTER (total_qty > 0) AS idle
    FROM panel GROUP BY card_no
),
entries AS (
    SELECT card_type, worth,
           CASE WHEN idle IS NULL THEN 'never_active' WHEN idle >= 3 THEN 'inactive' ELSE 'current' END AS status
    FROM in_use LEFT JOIN register USING (card_no)
    UNION ALL SELECT card_type, estimated_qty, 'new' FROM cold_start
)
SELECT coalesce(card_type, 'PH') AS card_type, status, count(*) AS num_cards, sum(worth) AS total_qty_kg
FROM entries WHERE EXISTS (FROM panel) GROUP BY 1, 2"""

SHOP_COMMODITY_SUPPLY_PLAN = f"""{MASTER},
shares AS (
    SELECT card_no, commodity_code, qty / sum(qty) OVER (PARTITION BY card_no) AS share
    FROM lines WHERE commodity_code IS NOT NULL AND qty > 0
)
SELECT coalesce(home_fps, 'UNKNOWN') AS home_fps, commodity_code,
       sum(predicted_qty_kg * coalesce(share, 1)) AS planned_qty_kg
FROM newest LEFT JOIN latest_shop USING (card_no) LEFT JOIN shares USING (card_no) GROUP BY 1, 2"""

FORECAST_BY_USED_SHOP = f"""{MASTER}
SELECT shop AS home_fps, sum(predicted_qty_kg) AS predicted_qty_kg, count(*) AS num_entities
FROM newest JOIN (SELECT DISTINCT card_no, shop FROM lines) USING (card_no) GROUP BY shop"""

DIRECT_VS_BOTTOM_UP = f"""{MASTER}
SELECT home_fps, sum(direct) AS direct_kg, sum(bottom_up) AS bottom_up_kg,
       coalesce(sum(direct), 0) - coalesce(sum(bottom_up), 0) AS gap_kg
FROM (SELECT home_fps, predicted_qty_kg AS direct FROM shop_forecasts
      WHERE saved_at = (SELECT max(saved_at) FROM shop_forecasts)
      UNION ALL BY NAME SELECT home_fps, predicted_qty_kg AS bottom_up FROM master)
GROUP BY home_fps"""


def _accuracy_sql(forecast_table: str, forecast_key: str, transaction_key: str) -> str:
    return f"""{HISTORY},
outcomes AS (
    SELECT saved_at, prediction_month, predicted_qty_kg AS predicted,
           coalesce((SELECT sum(qty) FROM lines
                     WHERE lines.{transaction_key} = f.{forecast_key} AND strftime(m, '%Y-%m') = f.prediction_month), 0) AS actual
    FROM {forecast_table} f
    WHERE {forecast_key} IS NOT NULL AND prediction_month IN (SELECT strftime(m, '%Y-%m') FROM months)
)
SELECT saved_at, prediction_month, count(*) AS num_rows, sum(predicted) AS predicted_kg,
       sum(actual) AS actual_kg, {ERROR_METRICS}
FROM outcomes GROUP BY saved_at, prediction_month"""


SAVED_FORECAST_ACCURACY = _accuracy_sql("card_forecasts", "card_no", "card_no")

SAVED_SHOP_FORECAST_ACCURACY = _accuracy_sql("shop_forecasts", "home_fps", "shop")

SHOP_SAFETY_STOCK = f"""{PAIR_PANEL},
shortfalls AS (
    SELECT home_fps, commodity_code, now.total_qty - greatest(avg(past.total_qty), 0) AS shortfall
    FROM panel now JOIN panel past USING (home_fps, commodity_code)
    WHERE past.months_back - now.months_back BETWEEN 1 AND 3
    GROUP BY home_fps, commodity_code, now.months_back, now.total_qty
),
margins AS (SELECT home_fps, commodity_code, quantile_cont(shortfall, 0.95) AS margin FROM shortfalls GROUP BY ALL),
means AS (
    SELECT home_fps, commodity_code, greatest(avg(total_qty), 0) AS predicted_qty_kg
    FROM panel WHERE months_back < 3 GROUP BY ALL
)
SELECT means.*, greatest(coalesce(margin, 0), 0) AS safety_stock_kg, predicted_qty_kg + safety_stock_kg AS stock_kg,
       {NEXT_MONTH} AS prediction_month
FROM means LEFT JOIN margins USING (home_fps, commodity_code)"""

RECONCILED_CARD_FORECAST = f"""{MASTER},
placed AS (
    SELECT card_no, coalesce(home_fps, 'UNKNOWN') AS home_fps, sum(predicted_qty_kg) AS kg
    FROM newest LEFT JOIN latest_shop USING (card_no) GROUP BY ALL
),
direct AS (FROM shop_forecasts WHERE saved_at = (SELECT max(saved_at) FROM shop_forecasts))
SELECT card_no, home_fps, kg AS predicted_qty_kg,
       CASE WHEN direct.predicted_qty_kg IS NULL THEN kg
            WHEN sum(kg) OVER shop = 0 THEN direct.predicted_qty_kg / count(*) OVER shop
            ELSE direct.predicted_qty_kg * kg / sum(kg) OVER shop END AS reconciled_qty_kg
FROM placed LEFT JOIN direct USING (home_fps) WINDOW shop AS (PARTITION BY home_fps)"""

FORECAST_REVISIONS = f"""{HISTORY}{LATEST_SHOP_CTE},
per_card AS (
    SELECT card_no, sum(predicted_qty_kg) FILTER (age = 1) AS new_kg, sum(predicted_qty_kg) FILTER (age = 2) AS old_kg
    FROM (SELECT *, dense_rank() OVER (ORDER BY saved_at DESC) AS age FROM card_forecasts)
    WHERE age <= 2 GROUP BY card_no
)
SELECT coalesce(home_fps, 'UNKNOWN') AS home_fps, coalesce(sum(old_kg), 0) AS previous_kg,
       coalesce(sum(new_kg) FILTER (old_kg IS NULL), 0) AS added_kg,
       coalesce(sum(old_kg) FILTER (new_kg IS NULL), 0) AS dropped_kg,
       coalesce(sum(new_kg - old_kg), 0) AS revised_kg, coalesce(sum(new_kg), 0) AS newest_kg
FROM per_card LEFT JOIN latest_shop USING (card_no) GROUP BY 1"""
