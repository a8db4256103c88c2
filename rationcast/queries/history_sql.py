"""Expected results of the history queries, in DuckDB SQL."""

from rationcast.queries.shared_sql import (
    CARD_PANEL,
    COLD_START,
    HISTORY,
    LATEST_FIRST,
    LATEST_SHOP_CTE,
    REGISTER,
)

_QUANTITY_AGGREGATES = "coalesce(sum(qty), 0) AS total_qty_kg, avg(qty) AS avg_qty_kg, count(qty) AS num_values"

MONTHLY_HISTORY = f"""{HISTORY}
SELECT strftime(m, '%Y-%m') AS allotment_yearmonth, coalesce(sum(qty), 0) AS total_qty_kg,
       count(DISTINCT txn_no) AS num_transactions, count(DISTINCT card_no) AS num_cards,
       coalesce(sum(qty), 0) / nullif(count(DISTINCT card_no), 0) AS avg_per_card
FROM lines WHERE m IS NOT NULL GROUP BY m ORDER BY m"""

QTY_BY_CARD_CATEGORY = f"""{HISTORY}
SELECT card_category, {_QUANTITY_AGGREGATES} FROM lines WHERE card_category IS NOT NULL GROUP BY card_category"""

QTY_BY_COMMODITY = f"""{HISTORY}
SELECT commodity_code,
       CASE commodity_code WHEN 41 THEN 'Rice' WHEN 43 THEN 'Wheat' WHEN 45 THEN 'Sugar/Other'
                           ELSE commodity_code::VARCHAR END AS commodity_name, {_QUANTITY_AGGREGATES}
FROM lines WHERE commodity_code IS NOT NULL GROUP BY commodity_code"""

CARD_TYPE_MAP = (
    "SELECT DISTINCT card_no, card_type FROM ration_cards WHERE card_no IS NOT NULL"
)

TXN_WITH_CARD_TYPE = f"{HISTORY}{REGISTER} SELECT * EXCLUDE (shop, m) FROM lines LEFT JOIN types USING (card_no)"

CARD_TYPE_COVERAGE = f"SELECT card_type, count(*) AS num_lines FROM ({TXN_WITH_CARD_TYPE}) GROUP BY card_type"

CARD_TYPE_MONTHLY_STATS = f"""{HISTORY},
chosen AS (FROM lines WHERE card_no IN (SELECT card_no FROM ration_cards WHERE card_type = 'A')),
sums AS (
    SELECT card_no, coalesce(sum(qty), 0) AS kg FROM chosen
    WHERE allotment_date IS NOT NULL GROUP BY card_no, allotment_date
)
FROM (SELECT 'A' AS card_type, (SELECT count(*) FROM chosen) AS num_lines, avg(kg) AS mean_kg,
             median(kg) AS median_kg, stddev_samp(kg) AS std_kg, count(DISTINCT card_no) AS num_cards
      FROM sums)
WHERE num_lines > 0"""

COLLECTION_TIMING = f"""{HISTORY},
multi AS (SELECT txn_no, txn_no AS multi_no FROM lines GROUP BY txn_no HAVING count(DISTINCT m) > 1)
SELECT m AS allotment_yearmonth, date_diff('month', txn_ts::DATE, m)::INT AS months_ahead, count(*) AS num_lines,
       coalesce(sum(qty), 0) AS total_qty_kg, count(DISTINCT txn_no) AS num_transactions,
       count(DISTINCT multi_no) AS num_multi_month
FROM lines LEFT JOIN multi USING (txn_no) WHERE m IS NOT NULL AND txn_ts IS NOT NULL GROUP BY 1, 2"""

LATEST_SHOP = f"{HISTORY}{LATEST_SHOP_CTE} FROM latest_shop"

SHOP_MOVES = f"""{HISTORY},
stays AS (
    SELECT card_no, m, home_fps FROM lines WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_no, m ORDER BY {LATEST_FIRST}) = 1
)
SELECT past.home_fps AS from_fps, now.home_fps AS to_fps, count(*) AS num_moves,
       count(DISTINCT now.card_no) AS num_cards
FROM stays now ASOF JOIN stays past ON now.card_no = past.card_no AND now.m > past.m
GROUP BY 1, 2 HAVING max(past.home_fps) <> max(now.home_fps)"""

NEW_CARDS = f"{HISTORY}{REGISTER} FROM register ANTI JOIN lines USING (card_no) WHERE card_no IS NOT NULL"

COLD_START_ESTIMATE = f"{COLD_START} FROM cold_start"

INACTIVE_CARDS = f"""{CARD_PANEL}
SELECT card_no, max(allotment_yearmonth) AS last_active_month, min(months_back)::INT AS months_inactive
FROM panel WHERE total_qty > 0 GROUP BY card_no HAVING min(months_back) >= 3"""

INACTIVITY_SPELLS = f"""{CARD_PANEL}
SELECT card_no, min(allotment_yearmonth) AS first_month, max(allotment_yearmonth) AS last_month,
       count(*)::INT AS num_months, min(months_back) > 0 AS resumed
FROM (SELECT *, sum((total_qty > 0)::INT) OVER (PARTITION BY card_no ORDER BY allotment_yearmonth) AS spell FROM panel)
WHERE total_qty <= 0 AND spell > 0 GROUP BY card_no, spell HAVING count(*) >= 3"""

CARD_LIFECYCLE_FLOWS = f"""{CARD_PANEL},
states AS (
    SELECT allotment_yearmonth AS m, total_qty > 0 AS active, lag(total_qty > 0, 1, false) OVER series AS was_active,
           sum((total_qty > 0)::INT) OVER series AS times_active
    FROM panel WINDOW series AS (PARTITION BY card_no ORDER BY allotment_yearmonth)
)
SELECT m AS allotment_yearmonth, count(*) FILTER (active) AS num_active,
       count(*) FILTER (active AND times_active = 1) AS num_first,
       count(*) FILTER (active AND was_active) AS num_continuing,
       count(*) FILTER (active AND NOT was_active AND times_active > 1) AS num_returning,
       count(*) FILTER (was_active AND NOT active) AS num_lapsed
FROM months LEFT JOIN states USING (m) GROUP BY m"""

# Exact reference results for the three approximate queries.

EXACT_HISTORY_WITH_TOTAL = f"""{HISTORY}
SELECT coalesce(strftime(m, '%Y-%m'), 'ALL') AS allotment_yearmonth, coalesce(sum(qty), 0) AS total_qty_kg,
       count(DISTINCT txn_no) AS transactions, count(DISTINCT card_no) AS cards
FROM lines WHERE m IS NOT NULL GROUP BY ROLLUP (m) HAVING count(*) > 0"""

SORTED_MONTHLY_TOTALS_PER_TYPE = f"""{HISTORY}{REGISTER}
SELECT card_type, list(kg ORDER BY kg) AS totals
FROM (SELECT card_no, coalesce(sum(qty), 0) AS kg FROM lines WHERE m IS NOT NULL GROUP BY card_no, m)
JOIN types USING (card_no) WHERE card_type IS NOT NULL GROUP BY card_type"""

EXACT_SHOP_ACTIVE_CARDS = f"""{HISTORY},
served AS (FROM lines WHERE card_no IS NOT NULL AND m IS NOT NULL)
SELECT shop AS home_fps, now.m AS allotment_yearmonth, num_lines, count(DISTINCT card_no) AS cards
FROM (SELECT shop, m, count(*) AS num_lines FROM served GROUP BY ALL) now JOIN served USING (shop)
WHERE date_diff('month', served.m, now.m) BETWEEN 0 AND 2 GROUP BY ALL"""

MISSED_MONTH_CAUSES = f"""{CARD_PANEL},
active AS (FROM panel WHERE total_qty > 1e-9),
misses AS (
    SELECT p.card_no, p.allotment_yearmonth AS missed, avg(a.total_qty) AS usual_kg
    FROM panel p JOIN active a ON a.card_no = p.card_no AND a.allotment_yearmonth < p.allotment_yearmonth
    WHERE p.total_qty <= 1e-9 GROUP BY ALL
),
placed AS (
    SELECT misses.*, coalesce(home_fps, 'UNKNOWN') AS place
    FROM misses LEFT JOIN lines ON lines.card_no = misses.card_no AND m < missed AND home_fps IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY misses.card_no, missed ORDER BY {LATEST_FIRST}) = 1
),
explained AS (
    SELECT place AS home_fps, missed AS allotment_yearmonth, usual_kg, CASE
        WHEN missed NOT IN (SELECT allotment_yearmonth FROM active) THEN 'system_gap'
        WHEN place <> 'UNKNOWN' AND NOT EXISTS (FROM lines WHERE shop = place AND m = missed AND qty > 0)
            THEN 'shop_idle'
        WHEN EXISTS (FROM active a WHERE a.card_no = placed.card_no AND a.allotment_yearmonth > missed) THEN 'paused'
        ELSE 'stopped' END AS cause
    FROM placed
)
SELECT home_fps, allotment_yearmonth, cause, count(*) AS num_cards, sum(usual_kg) AS missed_kg
FROM explained GROUP BY ALL"""

ENTITLEMENT_RATES = f"""{HISTORY}{REGISTER},
observed AS (
    FROM (
        SELECT card_no, commodity_code, sum(qty) AS kg FROM lines WHERE commodity_code IS NOT NULL AND m IS NOT NULL
        GROUP BY card_no, commodity_code, m HAVING kg > 1e-9
    ) JOIN (
        SELECT DISTINCT card_no, card_type, no_of_members AS size FROM register
        WHERE card_type IS NOT NULL AND no_of_members > 0
    ) USING (card_no)
)
SELECT card_type, commodity_code, count(*) AS num_observations, count(DISTINCT card_no) AS num_cards,
       avg(kg) AS kg_per_card, sum(kg) / sum(size) AS kg_per_member,
       CASE WHEN count(DISTINCT size) > 1 THEN avg(kg) - avg(size) * covar_pop(kg, size) / var_pop(size) END AS base_kg,
       CASE WHEN count(DISTINCT size) > 1 THEN covar_pop(kg, size) / var_pop(size) END AS kg_per_extra_member,
       CASE WHEN count(DISTINCT size) > 1 AND count(DISTINCT round(kg, 9)) > 1 THEN corr(kg, size) ** 2 END AS r2
FROM observed GROUP BY ALL"""

LINKED_CARD_GROUPS = f"""{HISTORY.replace("WITH", "WITH RECURSIVE", 1)},
listings AS (SELECT DISTINCT card_no, member_id FROM ration_members WHERE card_no || member_id IS NOT NULL),
links AS (
    SELECT a.card_no, b.card_no AS other, member_id FROM listings a JOIN listings b USING (member_id)
    WHERE a.card_no <> b.card_no
),
reach AS (
    SELECT card_no, other FROM links
    UNION SELECT reach.card_no, links.other FROM reach JOIN links ON reach.other = links.card_no
)
SELECT r.card_no, min(r.other) AS group_card_no, count(DISTINCT r.other) AS group_cards,
       count(DISTINCT l.member_id) AS group_members, count(*) FILTER (r.other = r.card_no) AS num_members,
       (SELECT count(DISTINCT member_id) FROM links WHERE links.card_no = r.card_no) AS num_shared,
       (SELECT coalesce(sum(qty), 0) FROM lines WHERE lines.card_no = r.card_no) AS total_qty_kg
FROM reach r JOIN listings l ON l.card_no = r.other GROUP BY r.card_no"""
