"""Baseline forecasts that need no training, used to benchmark models and as a fallback when no model is available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD,
    KG,
    MONTH,
    PREDICTED,
    PREDICTION_MONTH,
    QUANTITY,
    SHOP,
)
from rationcast.functions.metrics import error_metrics
from rationcast.functions.months import MonthSpan, format_month
from rationcast.functions.numbers import clip_at_zero, net_sum
from rationcast.operators.features import (
    WARM_UP_MONTHS,
    activity_features,
    lag_features,
    rolling_features,
)
from rationcast.operators.panel import (
    filter_entity_rows,
    month_span,
    fill_unknown_shop,
    quantity_panel,
)
from rationcast.operators.shops import latest_visit_time, latest_visit

ROLLING_MONTHS = 3

# Maps each baseline to the existing feature column that holds its prediction.
BASELINE_FEATURES = {
    "last_value": "lag_1",
    "rolling_mean": "rolling_mean_3m",
    "historical_mean": "cumulative_avg_qty",
    "seasonal_naive": "lag_12",
}


def month_total(value_col: str, span: MonthSpan, months_back: int) -> Column:
    """Return an aggregate expression for the monthly total `months_back` months before the last month."""
    return net_sum(
        F.when(F.col(MONTH) == span.from_last(-months_back), F.col(value_col))
    )


def _trailing_total(
    value_col: str, span: MonthSpan, months: int = ROLLING_MONTHS
) -> Column:
    return net_sum(
        F.when(
            F.col(MONTH).between(span.from_last(-months), span.from_last(-1)),
            F.col(value_col),
        )
    )


def _monthly_average(
    total: Column, span: MonthSpan, months: int = ROLLING_MONTHS
) -> Column:
    return clip_at_zero(total / max(min(months, len(span) - 1), 1))


def trailing_mean(
    value_col: str, span: MonthSpan, months: int = ROLLING_MONTHS
) -> Column:
    """Return an aggregate expression for the mean of up to `months` months before the last month.

    Missing months count as 0, and the result is clipped at 0.
    """
    return _monthly_average(_trailing_total(value_col, span, months), span, months)


def forecast_baselines(transactions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `last_value_kg` and `rolling_mean_kg` per entity in one aggregation, without building the panel.

    Like the trained models, both baselines exclude the last month because its data may be incomplete.
    The input can be individual transactions or monthly subtotals in a `qty` column.
    """
    span = month_span(transactions_df)
    return (
        filter_entity_rows(transactions_df, keys)
        .filter(F.lit(bool(span)))
        .groupBy(*keys)
        .agg(
            trailing_mean("qty", span, 1).alias("last_value_kg"),
            trailing_mean("qty", span).alias("rolling_mean_kg"),
        )
        .withColumn(PREDICTION_MONTH, format_month(span.from_last(1)))
    )


def rolling_means_with_shop(transactions_df: DataFrame) -> DataFrame:
    """Compute each card's three-month mean and attribute it to the card's latest shop, in a single pass."""
    span = month_span(transactions_df)
    by_card_shop = (
        filter_entity_rows(transactions_df, [CARD])
        .filter(F.lit(bool(span)))
        .groupBy(CARD, SHOP)
    )
    by_card = by_card_shop.agg(
        latest_visit_time(), _trailing_total("qty", span).alias("qty")
    ).groupBy(CARD)
    means_df = by_card.agg(
        latest_visit()[SHOP].alias(SHOP),
        _monthly_average(net_sum("qty"), span).alias(KG),
    )
    next_month = format_month(span.from_last(1))
    return fill_unknown_shop(means_df).withColumns(
        {"num_cards": F.lit(1), PREDICTION_MONTH: next_month}
    )


def evaluate_baselines_on_holdout(
    transactions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return error metrics for both baselines on the last month, or no rows if history is too short to test a model."""
    span = month_span(transactions_df)
    predictions_df = (
        filter_entity_rows(transactions_df, keys)
        .filter(F.lit(len(span) > WARM_UP_MONTHS))
        .groupBy(*keys)
        .agg(
            month_total("qty", span, 0).alias(QUANTITY),
            trailing_mean("qty", span, 1).alias("last_value"),
            trailing_mean("qty", span).alias("rolling_mean"),
        )
        .unpivot(QUANTITY, ["last_value", "rolling_mean"], "model", PREDICTED)
    )
    return predictions_df.groupBy("model").agg(
        F.count("*").alias("num_rows"), *error_metrics(QUANTITY, PREDICTED)
    )


def backtest(transactions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return error metrics for each baseline in `BASELINE_FEATURES`, for every month with enough history."""
    features = lag_features(keys) | rolling_features(keys) | activity_features(keys)
    predictions_df = (
        quantity_panel(transactions_df, keys)
        .withColumns(
            {model: features[name] for model, name in BASELINE_FEATURES.items()}
        )
        .unpivot([MONTH, QUANTITY], list(BASELINE_FEATURES), "model", PREDICTED)
        .filter(F.col(PREDICTED).isNotNull())
        .withColumn(PREDICTED, clip_at_zero(F.col(PREDICTED)))
    )
    return predictions_df.groupBy("model", MONTH).agg(
        F.count("*").alias("num_rows"), *error_metrics(QUANTITY, PREDICTED)
    )


def project_rolling_mean(
    transactions_df: DataFrame,
    keys: Sequence[str],
    horizon: int = 6,
    months: int = ROLLING_MONTHS,
) -> DataFrame:
    """Forecast `horizon` months with a recursive rolling mean, using each prediction as input to the next."""
    span = month_span(transactions_df)
    n_observed = max(min(months, len(span)), 1)
    latest_values = F.array(
        *(month_total("qty", span, lag) for lag in reversed(range(n_observed)))
    )

    def append_forecast(series: Column, _: Column) -> Column:
        window = F.slice(F.reverse(series), 1, months)
        return F.array_append(
            series,
            clip_at_zero(F.aggregate(window, F.lit(0.0), F.try_add) / F.size(window)),
        )

    series_df = (
        filter_entity_rows(transactions_df, keys)
        .filter(F.lit(bool(span)))
        .groupBy(*keys)
        .agg(latest_values.alias("series"))
    )
    forecasts = F.slice(
        F.aggregate(F.array_repeat(F.lit(0), horizon), "series", append_forecast),
        n_observed + 1,
        horizon,
    )
    months_ahead = F.col("step") + 1
    return series_df.select(
        *keys, F.posexplode(forecasts).alias("step", PREDICTED)
    ).select(
        *keys,
        months_ahead.alias("horizon"),
        PREDICTED,
        format_month(span.from_last(months_ahead)).alias(PREDICTION_MONTH)
    )


def compute_stock_levels(
    transactions_df: DataFrame, keys: Sequence[str], service_level: float = 0.95
) -> DataFrame:
    """Compute next month's stock level as the mean of the last three months plus safety stock.

    Safety stock is the `service_level` quantile of the entity's historical shortfall (actual demand minus the
    rolling mean forecast), clipped at 0.
    """
    span = month_span(transactions_df)
    rolling_mean = rolling_features(keys)[BASELINE_FEATURES["rolling_mean"]]
    is_forecast_month = F.col(MONTH) == span.from_last(1)
    predicted = clip_at_zero(F.col("expected"))
    shortfall = F.when(
        ~is_forecast_month & F.col("expected").isNotNull(), F.col(QUANTITY) - predicted
    )
    return (
        quantity_panel(transactions_df, keys, span.extended(1))
        .withColumn("expected", rolling_mean)
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_forecast_month, predicted)).alias(PREDICTED),
            clip_at_zero(F.percentile(shortfall, service_level)).alias(
                "safety_stock_kg"
            ),
        )
        .withColumn("stock_kg", F.col(PREDICTED) + F.col("safety_stock_kg"))
        .withColumn(PREDICTION_MONTH, format_month(span.from_last(1)))
    )
