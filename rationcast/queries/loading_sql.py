"""Expected results of the loading queries, in DuckDB SQL."""

from rationcast.queries.shared_sql import (
    CARD_PANEL,
    HISTORY,
    HISTORY_AND_DELIVERIES,
    parse_number_sql,
    panel_cte,
)

STORE_TYPED_TRANSACTIONS = f"""{HISTORY}
SELECT * EXCLUDE (shop, m), year(m)::INT AS allotment_year, month(m)::INT AS allotment_month,
       m AS allotment_yearmonth, year(txn_ts)::INT AS txn_year, month(txn_ts)::INT AS txn_month,
       (isodow(txn_ts) - 1)::INT AS txn_day_of_week
FROM lines"""

LOAD_PROFILE = """
SELECT 'transactions' AS input_name, count(*) AS num_rows, count(DISTINCT card_no) AS num_cards,
       min(allotment_date) AS first_allotment_date, max(allotment_date) AS last_allotment_date
FROM ration_txns
UNION ALL SELECT 'members', count(*), count(DISTINCT card_no), NULL, NULL FROM ration_members
UNION ALL SELECT 'cards', count(*), count(DISTINCT card_no), NULL, NULL FROM ration_cards"""

CARD_INTEGRITY_AUDIT = """
FROM (
    SELECT card_no, 'not_registered' AS issue FROM ration_txns ANTI JOIN ration_cards USING (card_no)
    UNION SELECT card_no, 'no_members' FROM ration_txns ANTI JOIN ration_members USING (card_no)
    UNION SELECT card_no, 'no_shop' FROM ration_txns GROUP BY card_no HAVING bool_and(home_fps IS NULL)
    UNION SELECT card_no, 'no_history' FROM ration_cards ANTI JOIN ration_txns USING (card_no)
    UNION SELECT card_no, 'repeated_card' FROM ration_cards GROUP BY card_no HAVING count(*) > 1
    UNION SELECT card_no, 'conflicting_type' FROM ration_cards GROUP BY card_no HAVING min(card_type) < max(card_type)
    UNION SELECT card_no, 'unknown_type' FROM ration_cards WHERE card_type IS NULL OR card_type NOT IN ('A', 'PH', 'S')
) WHERE card_no IS NOT NULL"""

SUSPECT_QUANTITIES = f"""{CARD_PANEL}
SELECT card_no, allotment_yearmonth, total_qty, usual_qty
FROM panel JOIN (SELECT card_no, median(total_qty) AS usual_qty FROM panel WHERE total_qty > 0 GROUP BY card_no)
USING (card_no) WHERE total_qty >= 3 * usual_qty"""

APPEND_TRANSACTION_BATCHES = f"""
SELECT batch_date, date_trunc('month', allotment_date)::DATE AS allotment_yearmonth,
       count(*) AS num_lines, coalesce(sum({parse_number_sql("qty")}), 0) AS total_qty
FROM (FROM ration_txns UNION ALL BY NAME FROM new_txns) GROUP BY ALL"""

MERGE_MONTHLY_PANEL = f"""{HISTORY_AND_DELIVERIES}{panel_cte(card_no="card_no")}
SELECT * EXCLUDE (months_back) FROM panel"""

LATEST_FORECAST_SNAPSHOT = """
SELECT 'predictions_card_level_' || strftime(saved_at, '%Y%m%d_%H%M%S') AS snapshot_name,
       card_no, predicted_qty_kg, prediction_month
FROM card_forecasts QUALIFY rank() OVER (ORDER BY saved_at DESC) = 1"""

CLEAN_TRANSACTION_HISTORY = f"""{HISTORY},
repairs AS (
    SELECT delivered.card_no, min(registered.card_no) AS repaired
    FROM (SELECT DISTINCT card_no FROM ration_txns ANTI JOIN ration_cards USING (card_no)) delivered
    JOIN ration_cards registered
      ON ltrim(trim(delivered.card_no, ' '), '0') = ltrim(trim(registered.card_no, ' '), '0')
    WHERE regexp_full_match(delivered.card_no, ' *[0-9]+ *') AND regexp_full_match(registered.card_no, ' *[0-9]+ *')
    GROUP BY delivered.card_no HAVING count(DISTINCT registered.card_no) = 1
)
SELECT coalesce(repaired, card_no) AS card_no,
       CASE WHEN card_no IS NULL THEN 'no_card' WHEN m IS NULL THEN 'no_month' WHEN qty IS NULL THEN 'bad_qty'
            ELSE 'clean' END AS status,
       count(*) AS num_lines, count(repaired) AS num_repaired, coalesce(sum(qty), 0) AS total_qty_kg
FROM lines LEFT JOIN repairs USING (card_no) GROUP BY 1, 2"""
