"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

The SQL favours readability over speed and uses a different approach from the Spark code wherever possible: dense
grids, date joins and ranking. Each CTE fragment extends the WITH clause of the previous one.
"""


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST(trim({column}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '{pattern}') AND isfinite({value}) THEN {value} END"


# Typed transaction lines and the months they span.
LINES_TEMPLATE = f"""
WITH lines AS (
    SELECT * REPLACE ({parse_number_sql("qty")} AS qty),
           coalesce(home_fps, 'UNKNOWN') AS shop, date_trunc('month', allotment_date)::DATE AS m
    FROM {{source}}
),
span AS (SELECT min(m) AS first_m, max(m) AS last_m FROM lines),
months AS (SELECT unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH))::DATE AS m FROM span)"""

HISTORY = LINES_TEMPLATE.replace("{source}", "ration_txns")
HISTORY_AND_DELIVERIES = LINES_TEMPLATE.replace(
    "{source}",
    "(FROM ration_txns UNION ALL SELECT * EXCLUDE (batch_date) FROM new_txns)",
)

LAST_MONTH = "(SELECT last_m FROM span)"
NEXT_MONTH = f"strftime({LAST_MONTH} + INTERVAL 1 MONTH, '%Y-%m')"


def panel_cte(**keys: str) -> str:
    """Build the `panel` CTE, with one row per entity and month. `keys` maps output names to columns of `lines`."""
    key_columns = ", ".join(keys)
    return f""",
keyed AS (
    SELECT {", ".join(f"{source} AS {alias}" for alias, source in keys.items())}, m, qty, txn_no, commodity_code AS code
    FROM lines WHERE {" AND ".join(f"lines.{source} IS NOT NULL" for source in keys.values())}
),
grid AS (SELECT *, unnest((SELECT list(m) FROM months)) AS m FROM (SELECT DISTINCT {key_columns} FROM keyed)),
panel AS (
    SELECT {key_columns}, m AS allotment_yearmonth, coalesce(sum(qty), 0) AS total_qty,
           count(DISTINCT txn_no) AS num_transactions, count(DISTINCT code) AS num_commodities,
           date_diff('month', m, {LAST_MONTH}) AS months_back
    FROM grid LEFT JOIN keyed USING ({key_columns}, m) GROUP BY {key_columns}, m
)"""


CARD_PANEL = HISTORY + panel_cte(card_no="card_no")
PAIR_PANEL = HISTORY + panel_cte(home_fps="shop", commodity_code="commodity_code")

# Aggregate over an entity's panel rows: the mean of the three months before the last, clipped at zero.
THREE_MONTH_MEAN = (
    "greatest(coalesce(avg(total_qty) FILTER (months_back BETWEEN 1 AND 3), 0), 0)"
)

REGISTER = f""",
register AS (SELECT card_no, card_type, {parse_number_sql("no_of_members")} AS no_of_members FROM ration_cards),
types AS (SELECT DISTINCT card_no, card_type FROM ration_cards WHERE card_no IS NOT NULL)"""

# Sort order for a card's transaction lines, most recent first.
LATEST_FIRST = "allotment_date DESC NULLS LAST, txn_ts DESC NULLS LAST, home_fps DESC"

LATEST_SHOP_CTE = f""",
latest_shop AS (
    SELECT card_no, home_fps, allotment_date, txn_ts FROM ration_txns
    WHERE card_no IS NOT NULL AND home_fps IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY {LATEST_FIRST}) = 1
)"""

# The latest card forecast, enriched with card type and shop.
MASTER = f"""{HISTORY}{REGISTER}{LATEST_SHOP_CTE},
newest AS (FROM card_forecasts WHERE saved_at = (SELECT max(saved_at) FROM card_forecasts)),
master AS (
    SELECT card_no, predicted_qty_kg, prediction_month,
           coalesce(card_type, 'PH') AS card_type, coalesce(home_fps, 'UNKNOWN') AS home_fps
    FROM newest LEFT JOIN types USING (card_no) LEFT JOIN latest_shop USING (card_no)
)"""

# Cold-start estimates for registered cards with no transactions.
COLD_START = f"""{CARD_PANEL}{REGISTER},
profiled AS (FROM panel LEFT JOIN register USING (card_no)),
cold_start AS (
    SELECT r.*, coalesce(
        (SELECT avg(total_qty) FROM profiled p WHERE p.card_type = r.card_type AND p.no_of_members = r.no_of_members),
        (SELECT avg(total_qty) FROM profiled p WHERE p.card_type = r.card_type),
        (SELECT avg(total_qty) FROM profiled)) AS estimated_qty
    FROM register r ANTI JOIN ration_txns USING (card_no) WHERE r.card_no IS NOT NULL
)"""

# Aggregates over columns `actual` and `predicted`.
ERROR_METRICS = """
    avg(abs(actual - predicted)) AS mae,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    100 * avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN min(actual) = max(actual) THEN (max(abs(actual - predicted)) < 1e-9)::DOUBLE
         ELSE 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r2"""
