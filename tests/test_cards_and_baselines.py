from datetime import datetime

import pytest

from rationcast.domain import CARD
from rationcast.operators import baselines, lifecycle, shops
from tests.builders import (
    cards,
    line,
    lines,
    month,
    registered,
    monthly_lines,
    settings,
)
from tests.compare import assert_same_rows


def test_baselines_exclude_latest_month(spark):
    history = lines(
        spark, monthly_lines("C1", [35, 20, 30]) + monthly_lines("C2", [1, -9])
    )
    assert_same_rows(
        baselines.forecast_baselines(history, [CARD]),
        [("C1", 20, 27.5, "2025-04"), ("C2", 0, 0, "2025-04")],
    )


@pytest.mark.parametrize(
    ("quantities", "continued"),
    [([30, 0, 60], [30, 30, 40]), ([12, 0], [6, 6, 4]), ([-30, 3, 9], [0, 4, 13 / 3])],
)
def test_rolling_mean_projection_is_recursive(spark, quantities, continued):
    projected = baselines.project_rolling_mean(
        lines(spark, monthly_lines("C1", quantities)), [CARD], horizon=3
    )
    assert_same_rows(
        projected.select("horizon", "predicted_qty_kg"), enumerate(continued, start=1)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_cold_start_falls_back_from_profile_to_card_type_to_global(spark, adaptive):
    history = lines(
        spark,
        monthly_lines("C1", [30, None])
        + monthly_lines("C2", [40, 50])
        + monthly_lines("C3", [10, 20]),
    )
    card_rows = [
        ("C1", "A", 2),
        ("C2", "A", 3),
        ("C3", "PH", 2),
        ("N1", "A", 2.0),
        ("N2", "A", 9),
        ("N3", "S", 1),
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        estimates = lifecycle.cold_start_estimates(
            history, cards(spark, [registered(*row) for row in card_rows])
        )
        assert_same_rows(
            estimates, [("N1", "A", 2, 15), ("N2", "A", 9, 30), ("N3", "S", 1, 25)]
        )


def test_dormancy_threshold(spark):
    rows = [
        line("march", 3, 1),
        line("april", 4, 1),
        line("never", 1, 0),
        line(None, 6, None),
    ]
    assert_same_rows(
        lifecycle.find_dormant_cards(lines(spark, rows)), [("march", month(3), 3)]
    )
    assert lifecycle.find_dormant_cards(lines(spark, rows), threshold=2).count() == 2


def test_month_with_zero_net_quantity_is_inactive(spark):
    rows = [line("C1", 1, 5), *(line("C1", 5, qty) for qty in (0.1, 0.2, -0.3))]
    assert_same_rows(
        lifecycle.find_dormant_cards(lines(spark, rows).coalesce(1)),
        [("C1", month(1), 4)],
    )


def test_inactivity_spells_distinguish_reactivation_from_churn(spark):
    history = lines(
        spark,
        monthly_lines("C1", [None, 1, None, None, None, 1, None, 1, None, None, 0])
        + monthly_lines("C2", [0]),
    )
    assert_same_rows(
        lifecycle.find_inactivity_spells(history),
        [("C1", month(3), month(5), 3, True), ("C1", month(9), month(11), 3, False)],
    )


def test_lifecycle_flows_include_months_without_transactions(spark):
    history = lines(
        spark,
        monthly_lines("C1", [1, 1, None, None, 1]) + monthly_lines("C2", [None, 1]),
    )
    flows = [
        (1, 1, 0, 0, 0),
        (2, 1, 1, 0, 0),
        (0, 0, 0, 0, 2),
        (0, 0, 0, 0, 0),
        (1, 0, 0, 1, 0),
    ]
    assert_same_rows(
        lifecycle.monthly_lifecycle_flows(history),
        [(month(n), *row) for n, row in enumerate(flows, start=1)],
    )


def test_latest_shop_orders_by_date_then_timestamp_then_shop_id_string(spark):
    noon = datetime(2025, 2, 3, 12)
    rows = [
        line("C1", 1, 1, shop="earlier month", txn_ts=datetime(2025, 6, 1)),
        line("C1", 2, 1, shop="no time"),
        line("C1", 2, 1, shop="9", txn_ts=noon),
        line("C1", 2, 1, shop="10", txn_ts=noon),
        line("C1", 3, 1, shop=None),
    ]
    assert_same_rows(
        shops.latest_shops(lines(spark, rows)), [("C1", "9", month(2), noon)]
    )


def test_shop_transitions_span_gaps_and_are_directional(spark):
    rows = [
        line("C1", n, 1, shop=shop)
        for n, shop in [(1, "S1"), (2, "S2"), (3, None), (7, "S1"), (8, "S2")]
    ]
    assert_same_rows(
        shops.count_shop_transitions(lines(spark, rows)),
        [("S1", "S2", 2, 1), ("S2", "S1", 1, 1)],
    )
