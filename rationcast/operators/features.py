"""Feature engineering on a dense monthly panel.

Every window is partitioned by entity and ordered by month, so any combination of them costs one sort and no
additional shuffle. Every window frame ends at the previous month to prevent target leakage.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rationcast.domain import CARD, FESTIVAL_MONTHS, MONSOON_MONTHS, MONTH, QUANTITY
from rationcast.functions.months import MonthSpan
from rationcast.operators.households import (
    HOUSEHOLD_FEATURES,
    attach_household_features,
)
from rationcast.operators.panel import month_span, repartitioned_quantity_panel
from rationcast.sources.tables import Inputs

# Lag offsets and rolling window sizes, in months.
LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6)

# Feature columns used by models at every forecast level.
BASE_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "rolling_mean_3m",
    "rolling_mean_6m",
    "rolling_std_3m",
    "rolling_std_6m",
    "month_sin",
    "month_cos",
    "quarter",
    "is_festival_season",
    "is_monsoon",
    "cumulative_active_months",
    "cumulative_avg_qty",
    "months_since_start",
    "activity_rate",
)

# The longest lag in BASE_FEATURES. Features are incomplete for this many months at the start of a panel.
WARM_UP_MONTHS = 6

SPLIT = "split"


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month, ascending."""
    return Window.partitionBy(*keys).orderBy(MONTH)


def lag_features(
    keys: Sequence[str], lags: Sequence[int] = LAGS, value_col: str = QUANTITY
) -> dict[str, Column]:
    """Build the `lag_N` and `yoy_change` columns.

    Lags that reach before the start of the panel are null. `yoy_change` leaks the target and is not used for training.
    """
    window = series_window(keys)
    columns = {
        f"lag_{months}": F.lag(value_col, months).over(window) for months in lags
    }
    return columns | {
        "yoy_change": F.col(value_col) - F.lag(value_col, 12).over(window)
    }


def rolling_features(
    keys: Sequence[str],
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
    value_col: str = QUANTITY,
) -> dict[str, Column]:
    """Build the rolling mean and sample standard deviation over preceding months, allowing partial windows."""
    return {
        f"rolling_{name}_{months}m": agg_func(value_col).over(
            series_window(keys).rowsBetween(-months, -1)
        )
        for name, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
        for months in window_sizes
    }


def activity_features(
    keys: Sequence[str], value_col: str = QUANTITY
) -> dict[str, Column]:
    """Build cumulative activity and quantity features per entity, starting from the panel's first month."""
    window = series_window(keys)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    active_months = F.count_if(F.col(value_col) > 0).over(preceding_window)
    month_number = F.row_number().over(window)
    return {
        "cumulative_active_months": active_months,
        "cumulative_avg_qty": F.avg(value_col).over(preceding_window),
        "months_since_start": month_number - 1,
        "activity_rate": active_months / month_number,
    }


def calendar_features(
    festival: Sequence[int] = FESTIVAL_MONTHS, monsoon: Sequence[int] = MONSOON_MONTHS
) -> dict[str, Column]:
    """Build calendar and seasonality features. Cyclical encoding keeps December adjacent to January."""
    month = F.month(MONTH)
    angle = month * math.tau / 12
    return {
        "month": month,
        "year": F.year(MONTH),
        "quarter": F.quarter(MONTH),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
        "is_festival_season": month.isin(*festival).cast("int"),
        "is_monsoon": month.isin(*monsoon).cast("int"),
    }


def with_date_parts(transactions: DataFrame) -> DataFrame:
    """Add date parts for the allotment month and the transaction timestamp. Monday is day 0."""
    return transactions.select(
        *(name for name in transactions.columns if name != MONTH),
        F.year(MONTH).alias("allotment_year"),
        F.month(MONTH).alias("allotment_month"),
        MONTH,
        F.year("txn_ts").alias("txn_year"),
        F.month("txn_ts").alias("txn_month"),
        F.weekday("txn_ts").alias("txn_day_of_week"),
    )


def with_base_features(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add all `BASE_FEATURES` in a single window pass."""
    columns = (
        lag_features(keys)
        | rolling_features(keys)
        | calendar_features()
        | activity_features(keys)
    )
    return panel.withColumns({name: columns[name] for name in BASE_FEATURES})


def uses_households(keys: Sequence[str], households: bool = True) -> bool:
    """Return whether household features are enabled and `keys` includes the card column."""
    return households and CARD in keys


def feature_names(keys: Sequence[str], households: bool = True) -> tuple[str, ...]:
    """Return the feature names for a forecast level: 25 with household features, 17 without."""
    return BASE_FEATURES + (
        HOUSEHOLD_FEATURES if uses_households(keys, households) else ()
    )


def build_feature_table(
    inputs: Inputs,
    keys: Sequence[str],
    households: bool = True,
    span: MonthSpan | None = None,
) -> DataFrame:
    """Build the feature table for a forecast level: keys, month, `total_qty` and the `feature_names` columns."""
    feature_table = with_base_features(
        repartitioned_quantity_panel(inputs.transactions, keys, span), keys
    )
    if uses_households(keys, households):
        if inputs.members is None or inputs.cards is None:
            raise ValueError(
                "Household features need members and cards; supply both or switch them off"
            )
        feature_table = attach_household_features(
            feature_table, inputs.members, inputs.cards
        )
    return feature_table.select(
        *keys, MONTH, QUANTITY, *feature_names(keys, households)
    )


def with_split(
    feature_table: DataFrame, features: Sequence[str], span: MonthSpan
) -> DataFrame:
    """Add `split`: `test` in the span's last month, `train` before it, null if a feature is missing."""
    is_complete = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in features))
    month, last_month = F.col(MONTH), span.from_last()
    return feature_table.withColumn(
        SPLIT,
        F.when(
            is_complete,
            F.when(month < last_month, "train").when(month == last_month, "test"),
        ),
    )


def get_complete_feature_rows(
    inputs: Inputs, keys: Sequence[str], households: bool = True
) -> DataFrame:
    """Return the feature table rows that have no null features, with their `split` column."""
    span = month_span(inputs.transactions)
    feature_table = with_split(
        build_feature_table(inputs, keys, households, span),
        feature_names(keys, households),
        span,
    )
    return feature_table.filter(F.col(SPLIT).isNotNull())


def training_rows(
    inputs: Inputs, keys: Sequence[str], households: bool = True
) -> DataFrame:
    """Return the `train` split without persisting it, which suits estimators that read their input once."""
    return (
        get_complete_feature_rows(inputs, keys, households)
        .filter(F.col(SPLIT) == "train")
        .drop(SPLIT)
    )


def get_scoring_rows(
    feature_table: DataFrame, features: Sequence[str], month: Column
) -> DataFrame:
    """Return the rows for `month`, filling null features with 0 so that every entity gets a forecast."""
    return (
        feature_table.filter(F.col(MONTH) == month)
        .drop(QUANTITY)
        .fillna(0, list(features))
    )
