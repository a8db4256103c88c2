"""Expected results of the report queries, in DuckDB SQL."""

from rationcast.queries.history_sql import MONTHLY_HISTORY
from rationcast.queries.shared_sql import MASTER

_FORECAST_AGGREGATES = (
    "coalesce(sum(predicted_qty_kg), 0) AS total_qty_kg, count(*) AS num_cards"
)

_MATRIX = f"""{MASTER},
matrix AS (
    SELECT coalesce(home_fps, 'TOTAL') AS home_fps, grouping(home_fps) = 1 AS is_total,
           coalesce(sum(predicted_qty_kg) FILTER (card_type = 'A'), 0) AS a_kg,
           coalesce(sum(predicted_qty_kg) FILTER (card_type = 'PH'), 0) AS ph_kg,
           coalesce(sum(predicted_qty_kg) FILTER (card_type = 'S'), 0) AS s_kg,
           coalesce(sum(predicted_qty_kg) FILTER (card_type IN ('A', 'PH', 'S')), 0) AS fps_total
    FROM master GROUP BY ROLLUP (master.home_fps)
)"""

FORECAST_REPORT = f"""{MASTER}
SELECT 4 - grouping(home_fps, card_type)::INT AS view_no, home_fps, card_type,
       NULL::VARCHAR AS allotment_yearmonth, {_FORECAST_AGGREGATES}
FROM master GROUP BY CUBE (home_fps, card_type)
UNION ALL SELECT 5, NULL, NULL, allotment_yearmonth, total_qty_kg, num_cards FROM ({MONTHLY_HISTORY})"""

FORECAST_MASTER = (
    f"{MASTER} SELECT *, home_fps <> 'UNKNOWN' AS has_known_shop FROM master"
)

KNOWN_SHOP_CARDS = f"{MASTER} FROM master WHERE home_fps <> 'UNKNOWN'"

MASTER_COVERAGE = f"""{MASTER}
SELECT card_type, count(*) AS num_cards, count(*) FILTER (home_fps <> 'UNKNOWN') AS num_with_shop
FROM master GROUP BY ROLLUP (card_type)"""

OVERALL_AGGREGATE = f"""{MASTER}
SELECT coalesce(sum(predicted_qty_kg), 0) AS total_predicted_qty_kg, count(*) AS total_cards,
       count(DISTINCT home_fps) AS total_fps,
       coalesce(sum(predicted_qty_kg) / count(DISTINCT home_fps), 0) AS avg_per_fps,
       coalesce(avg(predicted_qty_kg), 0) AS avg_per_card
FROM master"""

OVERALL_METRICS = f"""
SELECT unnest(['Total Predicted Quantity (kg)', 'Total Cards', 'Total FPS Shops',
               'Average per FPS (kg)', 'Average per Card (kg)']) AS metric,
       unnest([total_predicted_qty_kg, total_cards, total_fps, avg_per_fps, avg_per_card]) AS value
FROM ({OVERALL_AGGREGATE})"""

CARD_TYPE_BREAKDOWN = f"""{MASTER}
SELECT card_type, {_FORECAST_AGGREGATES}, avg(predicted_qty_kg) AS avg_per_card,
       100 * sum(predicted_qty_kg) / (SELECT nullif(sum(predicted_qty_kg), 0) FROM master) AS share_pct,
       CASE card_type WHEN 'A' THEN 'Antyodaya (Poorest Households)' WHEN 'PH' THEN 'Priority Household'
                      WHEN 'S' THEN 'State Priority' ELSE card_type END AS card_type_name
FROM master GROUP BY card_type ORDER BY round(total_qty_kg, 9) DESC, card_type"""

SHOP_BREAKDOWN = f"""{MASTER}
SELECT home_fps, {_FORECAST_AGGREGATES}, avg(predicted_qty_kg) AS avg_per_card
FROM master GROUP BY home_fps ORDER BY round(total_qty_kg, 9) DESC, home_fps"""

SHOP_CARD_TYPE_BREAKDOWN = f"""{MASTER}
SELECT home_fps, card_type, {_FORECAST_AGGREGATES}
FROM master GROUP BY home_fps, card_type ORDER BY home_fps, round(total_qty_kg, 9) DESC, card_type"""

SHOP_CARD_TYPE_MATRIX = f"{_MATRIX} FROM matrix"

VERIFY_CONSISTENCY = f"""{MASTER}
SELECT grand_total, grand_total AS card_type_sum, grand_total AS fps_sum, grand_total AS fps_cardtype_sum,
       forecast_total, true AS all_match,
       abs(forecast_total - grand_total) <= 1e-8 + 1e-5 * grand_total AS matches_forecast
FROM (SELECT (SELECT coalesce(sum(predicted_qty_kg), 0) FROM master) AS grand_total,
             (SELECT coalesce(sum(predicted_qty_kg), 0) FROM newest) AS forecast_total)"""

CROSS_CHECK_CARD_TYPE = f"""{MASTER}
SELECT card_type, sum(predicted_qty_kg) AS matrix_kg, sum(predicted_qty_kg) AS breakdown_kg, true AS is_match
FROM master WHERE card_type IN ('A', 'PH', 'S') GROUP BY card_type"""

TOP_CARD_FORECASTS = f"""{MASTER}
SELECT (row_number() OVER (ORDER BY predicted_qty_kg DESC, card_no NULLS LAST, prediction_month))::INT AS rank_no,
       card_no, predicted_qty_kg, prediction_month
FROM newest QUALIFY rank_no <= 10"""

TOP_SHOPS_WITH_REMAINDER = f"""
SELECT rank_no, max(home_fps) FILTER (rank_no <= 20) AS home_fps, sum(total_qty_kg) AS total_qty_kg,
       sum(num_cards)::BIGINT AS num_cards, max(avg_per_card) FILTER (rank_no <= 20) AS avg_per_card
FROM (SELECT *, least(row_number() OVER (ORDER BY round(total_qty_kg, 9) DESC, home_fps), 21)::INT AS rank_no
      FROM ({SHOP_BREAKDOWN}))
GROUP BY rank_no"""

TOP_SHOP_MATRIX = f"""{_MATRIX}
SELECT (row_number() OVER (ORDER BY is_total DESC, round(fps_total, 9) DESC, home_fps) - 1)::INT AS rank_no,
       * EXCLUDE (is_total)
FROM matrix QUALIFY rank_no <= 15"""

HISTORY_WITH_FORECAST = f"""{MASTER}
SELECT allotment_yearmonth, 'Historical' AS status, total_qty_kg, num_cards, avg_per_card FROM ({MONTHLY_HISTORY})
UNION ALL SELECT max(prediction_month), 'FORECAST', {_FORECAST_AGGREGATES}, avg(predicted_qty_kg) FROM master HAVING count(*) > 0"""

SAVED_RUN_SUMMARIES = """
SELECT level, saved_at, max(prediction_month) AS prediction_month, count(*) AS num_entities,
       sum(predicted_qty_kg) AS total_qty_kg, avg(predicted_qty_kg) AS avg_per_entity
FROM (SELECT 'card' AS level, * FROM card_forecasts UNION ALL SELECT 'fps', * FROM shop_forecasts)
GROUP BY level, saved_at"""
