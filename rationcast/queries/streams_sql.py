"""Expected final results of the streaming jobs, in DuckDB SQL."""

from rationcast.queries.features_sql import MONTHLY_CONSUMPTION
from rationcast.queries.shared_sql import (
    CARD_PANEL,
    HISTORY,
    HISTORY_AND_DELIVERIES,
    LATEST_SHOP_CTE,
    NEXT_MONTH,
    THREE_MONTH_MEAN,
    panel_cte,
)

STREAM_MONTHLY_CONSUMPTION = MONTHLY_CONSUMPTION

STREAM_CARD_STATUS = f"""{CARD_PANEL}{LATEST_SHOP_CTE},
activity AS (
    SELECT card_no, max(allotment_yearmonth) AS last_active_month, min(months_back)::INT AS months_inactive
    FROM panel WHERE total_qty > 0 GROUP BY card_no
)
SELECT card_no, coalesce(home_fps, 'UNKNOWN') AS home_fps, last_active_month, months_inactive,
       coalesce(months_inactive >= 3, false) AS is_inactive
FROM (SELECT DISTINCT card_no FROM keyed) LEFT JOIN latest_shop USING (card_no) LEFT JOIN activity USING (card_no)"""

STREAM_UNSEEN_LINES = (
    "SELECT * EXCLUDE (batch_date) FROM new_txns EXCEPT SELECT * FROM ration_txns"
)

STREAM_OFFTAKE_VS_FORECAST = f"""{HISTORY}
SELECT *, predicted_qty_kg - collected_kg AS remaining_kg, collected_kg > predicted_qty_kg AS is_over
FROM (SELECT f.home_fps, prediction_month, predicted_qty_kg, coalesce(sum(qty), 0) AS collected_kg
      FROM shop_forecasts f LEFT JOIN lines ON shop = f.home_fps AND strftime(m, '%Y-%m') = prediction_month
      WHERE saved_at = (SELECT max(saved_at) FROM shop_forecasts) GROUP BY ALL)"""

STREAM_FORECAST_REFRESH = f"""{HISTORY_AND_DELIVERIES}{panel_cte(home_fps="shop", commodity_code="commodity_code")}
SELECT home_fps, commodity_code, {THREE_MONTH_MEAN} AS predicted_qty_kg, {NEXT_MONTH} AS prediction_month
FROM panel GROUP BY home_fps, commodity_code"""
