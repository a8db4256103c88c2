from collections import defaultdict
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rationcast.domain import CARD, LEVELS, MONTH, SHOP
from rationcast.functions.months import MonthSpan
from rationcast.operators import features, panel
from rationcast.operators.households import aggregate_demographics
from rationcast.sources.tables import Inputs
from tests.builders import (
    cards,
    line,
    lines,
    member,
    members,
    month,
    registered,
    monthly_lines,
)
from tests.compare import assert_same_rows


def compute_feature_columns(spark, quantities, columns) -> dict[str, list]:
    features_df = panel.quantity_panel(
        lines(spark, monthly_lines("C1", quantities)), [CARD]
    ).withColumns(columns)
    return features_df.orderBy(MONTH).toArrow().to_pydict()


def make_household_inputs(spark, rows) -> Inputs:
    return Inputs(
        lines(spark, rows),
        members(spark, [member("C1", 30)]),
        cards(spark, [registered("C1")]),
    )


def test_panel_zero_fills_leading_interior_and_trailing_gaps(spark):
    rows = [
        line("C1", 1, 10),
        line("C1", 1, 25, txn="T2"),
        line("C1", 4, 20),
        line("C2", 2, 15),
        line("C3", None, 9),
    ]
    expected = {"C1": [35, 0, 0, 20], "C2": [0, 15, 0, 0], "C3": [0, 0, 0, 0]}
    assert_same_rows(
        panel.quantity_panel(lines(spark, rows), [CARD]),
        [
            (card, month(n), qty)
            for card, values in expected.items()
            for n, qty in enumerate(values, start=1)
        ],
    )


def test_panel_groups_null_shops_under_unknown(spark):
    rows = [line("C1", 1, 2, shop=None), line(None, 1, 3, shop="UNKNOWN")]
    assert_same_rows(
        panel.quantity_panel(lines(spark, rows), [SHOP]), [("UNKNOWN", month(1), 5)]
    )


def test_filter_month_range_excludes_mistyped_year(spark):
    rows = [
        line("C1", date(205, 1, 1), 1),
        line("C1", date(2025, 2, 28), 2),
        line("C1", 3, 3),
        line("C2", None, 4),
    ]
    filtered_df = panel.filter_month_range(
        lines(spark, rows), first=month(1), last=month(2)
    )
    assert_same_rows(
        panel.quantity_panel(filtered_df, [CARD]),
        [("C1", month(2), 2), ("C2", month(2), 0)],
    )


def test_panel_respects_explicit_month_span(spark):
    rows = [
        *monthly_lines("C1", [1, 2, None, 4, None, None, 7]),
        line("C1", None, 9),
        line("C2", 1, 1),
        line("C3", 9, 1),
    ]
    panel_df = panel.quantity_panel(
        lines(spark, rows), [CARD], MonthSpan(month(3), month(5))
    )
    expected = {"C1": [0, 4, 0], "C2": [0, 0, 0], "C3": [0, 0, 0]}
    assert_same_rows(
        panel_df,
        [
            (card, month(n), qty)
            for card in expected
            for n, qty in enumerate(expected[card], start=3)
        ],
    )


TXN_LINE_STRATEGY = st.builds(
    line,
    card=st.sampled_from(["C1", "C2", "", None]),
    when=st.none() | st.integers(1, 6),
    qty=st.none() | st.integers(-5, 20),
    commodity=st.sampled_from([41, 43, 0, 63, 64, 105, -1, None]),
    txn=st.sampled_from(["T1", "T2", None]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(TXN_LINE_STRATEGY, min_size=5, max_size=60), st.integers(1, 4))
def test_consumption_panel_matches_python_reference(spark, rows, num_partitions):
    rows_by_card_month = defaultdict(list)
    for row in rows:
        rows_by_card_month[row["card_no"], row["allotment_date"]].append(row)
    month_numbers = [day.month for _, day in rows_by_card_month if day]
    expected = [
        (
            card,
            month(n),
            sum(float(row["qty"] or 0) for row in rows_by_card_month[card, month(n)]),
            len({row["txn_no"] for row in rows_by_card_month[card, month(n)]} - {None}),
            len(
                {row["commodity_code"] for row in rows_by_card_month[card, month(n)]}
                - {None}
            ),
        )
        for card in {card for card, _ in rows_by_card_month} - {None}
        for n in range(min(month_numbers, default=1), max(month_numbers, default=0) + 1)
    ]
    assert_same_rows(
        panel.consumption_panel(lines(spark, rows).repartition(num_partitions), [CARD]),
        expected,
    )


def test_lag_features_and_year_over_year_change(spark):
    columns = compute_feature_columns(
        spark, [35, 20, 30, *[None] * 9, 40], features.lag_features([CARD], lags=[1, 2])
    )
    assert columns["lag_1"][:5] == [None, 35, 20, 30, 0]
    assert columns["lag_2"][:5] == [None, None, 35, 20, 30]
    assert columns["yoy_change"] == [None] * 12 + [5]


def test_rolling_features_allow_partial_windows(spark):
    columns = compute_feature_columns(
        spark, [35, 20, 30, 25, 28], features.rolling_features([CARD])
    )
    assert columns["rolling_mean_3m"] == pytest.approx(
        [None, 35, 27.5, 28.3333, 25], abs=1e-4
    )
    assert columns["rolling_std_3m"] == pytest.approx(
        [None, None, 10.6066, 7.6376, 5], abs=1e-4
    )


def test_activity_features_use_only_prior_months(spark):
    columns = compute_feature_columns(
        spark, [10, 0, 20, 0], features.activity_features([CARD])
    )
    assert columns["cumulative_active_months"] == [0, 1, 1, 2]
    assert columns["cumulative_avg_qty"] == [None, 10, 5, 10]
    assert columns["months_since_start"] == [0, 1, 2, 3]
    assert columns["activity_rate"] == pytest.approx([0, 1 / 2, 1 / 3, 1 / 2])


def test_season_months_are_configurable(spark):
    columns = compute_feature_columns(
        spark, [1, 1, 1], features.calendar_features(festival=[1], monsoon=[2, 3])
    )
    assert (columns["is_festival_season"], columns["is_monsoon"]) == (
        [1, 0, 0],
        [0, 1, 1],
    )


def test_day_of_week_is_zero_for_monday(spark):
    rows = [line("C1", 1, 1, txn_ts=datetime(2025, 9, day, 23, 59)) for day in (7, 8)]
    assert_same_rows(
        features.with_date_parts(lines(spark, rows)).select("txn_day_of_week"),
        [(6,), (0,)],
        True,
    )


def test_household_age_bands_and_gender_ratio(spark):
    demographics = zip(
        [17, 18, 60, 61, None], ["Female", "Male", "Female", "female", None]
    )
    household_df = aggregate_demographics(
        members(spark, [member("C1", age, gender) for age, gender in demographics])
    )
    assert_same_rows(household_df, [("C1", 5, 39, 17, 61, 2, 1, 0.4, 1, 2, 1)])


@pytest.mark.parametrize("level", LEVELS)
@pytest.mark.parametrize("households", [True, False])
def test_household_features_apply_to_card_levels_only(spark, level, households):
    features_df = features.build_feature_table(
        make_household_inputs(spark, monthly_lines("C1", [1, 2])),
        LEVELS[level],
        households,
    )
    assert len(features_df.columns) - len(LEVELS[level]) - 2 == (
        25 if households and level.startswith("card") else 17
    )


def test_household_features_require_members_and_cards(spark):
    with pytest.raises(ValueError, match="members and cards"):
        features.build_feature_table(
            Inputs(lines(spark, monthly_lines("C1", [1]))), [CARD]
        )


def test_features_do_not_leak_current_or_future_targets(spark):
    def build_features_through_month_nine(quantities):
        features_df = features.build_feature_table(
            make_household_inputs(spark, monthly_lines("C1", quantities)), [CARD]
        )
        return features_df.filter(F.col(MONTH) <= month(9)).drop("total_qty")

    history = [5, 0, 7, 3, None, 9, 2, 4]
    assert_same_rows(
        build_features_through_month_nine([*history, 6, 6]),
        build_features_through_month_nine([*history, 0, 600]),
    )


@pytest.mark.parametrize(
    ("months", "expected"), [(8, {7: "train", 8: "test"}), (7, {7: "test"}), (6, {})]
)
def test_train_test_split_starts_after_warm_up(spark, months, expected):
    inputs = make_household_inputs(
        spark,
        monthly_lines("C1", [1] * months) + monthly_lines("unregistered", [1] * months),
    )
    features_df = features.build_feature_table(inputs, [CARD])
    split_df = features.with_split(
        features_df,
        features.feature_names([CARD]),
        panel.month_span(inputs.transactions),
    )
    assert_same_rows(
        split_df.select(CARD, MONTH, "split").dropna(),
        [("C1", month(n), s) for n, s in expected.items()],
    )
