"""Test queries against hand-calculated results for a synthetic district with three cards and seven months.

month        1    2    3    4    5    6    7
C1 at S1    10   10   10   10   10   40   20     rice; type A
C2 at S2     6    6    6                         wheat; registered twice, as PH and as S
C3                                         4     null shop, unknown commodity; not registered
C4                                               type A; registered like C1, no transactions
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rationcast.operators import hierarchy
from rationcast.queries import history, loading, planning, reports
from tests.builders import (
    line,
    member,
    month,
    registered,
    saved_forecast_row,
    monthly_lines,
    write_data_folder,
)
from tests.compare import assert_same_rows, collect_rows

JUNE = datetime(2025, 6, 28)
JULY = datetime(2025, 7, 28)
DISTRICT_TABLES = {
    "ration_txns": [
        *monthly_lines("C1", [10] * 5, card_category="A"),
        line("C1", 6, 40, txn="T2", txn_ts=JUNE, card_category="A"),
        line("C1", 7, 20, txn="T2", txn_ts=JUNE, card_category="A"),
        *monthly_lines(
            "C2", [6] * 3, shop="S2", commodity=43, txn="T3", card_category="PH"
        ),
        line("C3", 7, 4, shop=None, commodity=99, txn="T4", txn_ts=JULY),
        line("C3", 7, "four", shop=None, commodity=99, txn="T4", txn_ts=JULY),
    ],
    "ration_members": [
        member("C1", 30),
        member("C1", 5, member_id="M2"),
        member("C2", 60, member_id="M3"),
    ],
    "ration_cards": [
        registered("C1", "A"),
        registered("C2", "PH"),
        registered("C2", "S"),
        registered("C4", "A"),
    ],
    "card_forecasts": [
        *(
            saved_forecast_row(card, kg, "2025-07", JUNE)
            for card, kg in [("C1", 17.0), ("C3", 8.0)]
        ),
        *(
            saved_forecast_row(card, kg, "2025-08", JULY)
            for card, kg in [("C1", 25.0), ("C2", 3.0), ("C9", 2.0)]
        ),
    ],
    "shop_forecasts": [
        saved_forecast_row(shop, kg, "2025-07", JUNE)
        for shop, kg in [("S1", 22.0), ("S3", 2.0)]
    ],
}

MONTHLY_TOTALS = [
    (1, 16, 2),
    (2, 16, 2),
    (3, 16, 2),
    (4, 10, 1),
    (5, 10, 1),
    (6, 40, 1),
    (7, 24, 2),
]

# Month 7 actuals per card are 20, 0 and 4 kg, with a mean of 8 and a total sum of squares of 224.
LAST_VALUE_ERRORS = (3, (20 + 4) / 3, (416 / 3) ** 0.5, 100, 1 - 416 / 224)
ROLLING_MEAN_ERRORS = (3, 4 / 3, (16 / 3) ** 0.5, 50, 1 - 16 / 224)

EXPECTED = {
    loading.load_profile: [
        ("transactions", 12, 3, month(1), month(7)),
        ("members", 3, 2, None, None),
        ("cards", 4, 3, None, None),
    ],
    loading.card_integrity_audit: [
        ("C2", "repeated_card"),
        ("C2", "conflicting_type"),
        ("C3", "not_registered"),
        ("C3", "no_members"),
        ("C3", "no_shop"),
        ("C4", "no_history"),
    ],
    loading.suspect_quantities: [("C1", month(6), 40, 10)],
    history.collection_timing: [
        (month(6), 0, 1, 40, 1, 1),
        (month(7), 1, 1, 20, 1, 1),
        (month(7), 0, 2, 4, 1, 0),
    ],
    history.monthly_history: [
        (f"2025-0{m}", kg, num_cards, num_cards, kg / num_cards)
        for m, kg, num_cards in MONTHLY_TOTALS
    ],
    history.qty_by_card_category: [("A", 110, 110 / 7, 7), ("PH", 18, 6, 3)],
    history.qty_by_commodity: [
        (41, "Rice", 110, 110 / 7, 7),
        (43, "Wheat", 18, 6, 3),
        (99, "99", 4, 4, 1),
    ],
    planning.procurement_plan: [
        ("A", "current", 1, (10 + 10 + 40) / 3),
        ("A", "new", 1, 110 / 7),
        ("PH", "current", 1, 0),
        ("PH", "inactive", 1, 0),
        ("S", "inactive", 1, 0),
    ],
    # The 95th percentile of six shortfalls is interpolated 75% of the way from the second largest to the largest.
    planning.shop_safety_stock: [
        ("S1", 41, 70 / 3, 22.5, 70 / 3 + 22.5, "2025-08"),
        ("S2", 43, 0, 0, 0, "2025-08"),
        ("UNKNOWN", 99, 4 / 3, 3, 4 / 3 + 3, "2025-08"),
    ],
    planning.forecast_revisions: [
        ("S1", 17, 0, 0, 8, 25),
        ("S2", 0, 3, 0, 0, 3),
        ("UNKNOWN", 8, 2, 8, 0, 2),
    ],
    planning.direct_vs_bottom_up: [
        ("S1", 22, 25, -3),
        ("S2", None, 6, -6),
        ("S3", 2, None, 2),
        ("UNKNOWN", None, 2, -2),
    ],
    planning.saved_forecast_accuracy: [
        (JUNE, "2025-07", 2, 25, 24, 3.5, 12.5**0.5, 57.5, 1 - 25 / 128)
    ],
    planning.saved_shop_forecast_accuracy: [
        (JUNE, "2025-07", 2, 24, 20, 2, 2, 10, 1 - 8 / 200)
    ],
    planning.baseline_holdout_scores: [
        ("last_value", *LAST_VALUE_ERRORS),
        ("rolling_mean", *ROLLING_MEAN_ERRORS),
    ],
    reports.history_with_forecast: [
        *(
            (f"2025-0{m}", "Historical", kg, num_cards, kg / num_cards)
            for m, kg, num_cards in MONTHLY_TOTALS
        ),
        ("2025-08", "FORECAST", 33, 4, 8.25),
    ],
    reports.master_coverage: [("A", 1, 1), ("PH", 2, 1), ("S", 1, 1), (None, 4, 3)],
    reports.shop_card_type_matrix: [
        ("S1", False, 25, 0, 0, 25),
        ("S2", False, 0, 3, 3, 6),
        ("UNKNOWN", False, 0, 2, 0, 2),
        ("TOTAL", True, 25, 5, 3, 33),
    ],
    reports.top_shop_matrix: [
        (1, "S1", 25, 0, 0, 25),
        (2, "S2", 0, 3, 3, 6),
        (3, "UNKNOWN", 0, 2, 0, 2),
        (0, "TOTAL", 25, 5, 3, 33),
    ],
    reports.cross_check_card_type: [
        ("A", 25, 25, True),
        ("PH", 5, 5, True),
        ("S", 3, 3, True),
    ],
}


@pytest.fixture(scope="module")
def district(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("district"), **DISTRICT_TABLES)


@pytest.fixture(scope="module")
def results(spark, district):
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: collect_rows(query_fn(spark, district)), query
            )
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_result(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


def test_baseline_backtest_metrics_for_last_month(spark, district):
    backtest_rows = collect_rows(planning.baseline_backtest(spark, district))
    assert len(backtest_rows) == 3 * 6
    historical_mean_row = (
        "historical_mean",
        3,
        (5 + 3 + 4) / 3,
        (50 / 3) ** 0.5,
        62.5,
        1 - 50 / 224,
    )
    assert_same_rows(
        [
            (model, *metrics)
            for model, target_month, *metrics in backtest_rows
            if target_month == month(7)
        ],
        [
            ("last_value", *LAST_VALUE_ERRORS),
            ("rolling_mean", *ROLLING_MEAN_ERRORS),
            historical_mean_row,
        ],
    )


def test_cross_check_detects_shop_missing_from_matrix(spark, district, monkeypatch):
    original_shop_matrix = hierarchy.shop_matrix
    monkeypatch.setattr(
        hierarchy,
        "shop_matrix",
        lambda totals_df: original_shop_matrix(
            totals_df.filter(F.col("home_fps") != "S2")
        ),
    )
    expected = [("A", 25, 25, True), ("PH", 2, 5, False), ("S", 0, 3, False)]
    assert_same_rows(reports.cross_check_card_type(spark, district), expected)
