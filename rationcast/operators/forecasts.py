"""Forecast post-processing: summaries, conversion between levels and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD,
    COMMODITY,
    KG,
    MONTH,
    PREDICTED,
    PREDICTION_MONTH,
    QUANTITY,
    SHOP,
)
from rationcast.functions.metrics import evaluation_metrics
from rationcast.functions.months import format_month
from rationcast.functions.numbers import sum_or_zero
from rationcast.operators.hierarchy import (
    aggregate_by_card,
    subtotals,
    with_latest_shop,
)
from rationcast.operators.joins import join_lookup
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    month_span,
    monthly_totals,
    fill_unknown_shop,
    filter_month_range,
)
from rationcast.operators.ranking import rank_top_k
from rationcast.operators.shops import latest_visit_time, latest_visit
from rationcast.sources.workspace import materialize


def summarise_forecast(forecast: DataFrame, *group_cols: str) -> DataFrame:
    """Return a forecast's month, entity count, total and mean, optionally grouped by `group_cols`."""
    return forecast.groupBy(*group_cols).agg(
        F.max(PREDICTION_MONTH).alias(PREDICTION_MONTH),
        F.count("*").alias("num_entities"),
        F.sum(PREDICTED).alias(KG),
        F.avg(PREDICTED).alias("avg_per_entity"),
    )


def top_forecasts(forecast: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Return the `k` largest forecasts, breaking ties by ascending key."""
    return rank_top_k(
        forecast, [F.desc(PREDICTED), *map(F.asc_nulls_last, keys), PREDICTION_MONTH], k
    )


def attribute_to_level(
    forecast: DataFrame,
    transactions: DataFrame,
    keys: Sequence[str],
    target_keys: Sequence[str],
) -> DataFrame:
    """Attribute each entity's full forecast to every target entity it shares a transaction row with.

    The result is an upper bound per target, not an allocation: a card seen at two shops counts fully at both.
    Use the views in `hierarchy` for additive totals. A forecast already at the target level is returned unchanged.
    """
    if set(target_keys) == set(keys):
        return forecast
    all_keys = list(dict.fromkeys([*keys, *target_keys]))
    entity_pairs = (
        filter_entity_rows(transactions, all_keys).select(*all_keys).distinct()
    )
    per_entity = forecast.groupBy(*keys).agg(
        F.sum(PREDICTED).alias(PREDICTED), F.count("*").alias("num_entities")
    )
    return (
        join_lookup(entity_pairs, per_entity, keys, "inner")
        .groupBy(*target_keys)
        .agg(
            F.sum(PREDICTED).alias(PREDICTED),
            F.sum("num_entities").alias("num_entities"),
        )
    )


def build_supply_plan(forecast: DataFrame, transactions: DataFrame) -> DataFrame:
    """Allocate a card-level forecast to shops and commodities, preserving its total.

    Each card's forecast is assigned to its latest shop and split by its historical commodity shares. For a card
    with no collection history, the full forecast is assigned to a null commodity.
    """
    collected_qty = F.greatest(
        F.when(F.col(COMMODITY).isNotNull(), F.col("qty")), F.lit(0.0)
    )
    card_window = Window.partitionBy(CARD)
    card_kg = F.sum("kg").over(card_window)
    commodity_shares = (
        filter_entity_rows(transactions, [CARD])
        .groupBy(CARD, SHOP, COMMODITY)
        .agg(latest_visit_time(), F.sum(collected_qty).alias("kg"))
        .select(
            CARD,
            latest_visit().over(card_window)[SHOP].alias(SHOP),
            F.when(card_kg > 0, F.col(COMMODITY)).alias(COMMODITY),
            F.coalesce(
                F.try_divide("kg", card_kg), 1 / F.count("*").over(card_window)
            ).alias("share"),
        )
        .filter(F.col("share") > 0)
    )
    return (
        fill_unknown_shop(
            aggregate_by_card(forecast).join(commodity_shares, CARD, "left")
        )
        .groupBy(SHOP, COMMODITY)
        .agg(F.sum(F.col(KG) * F.coalesce("share", F.lit(1.0))).alias("planned_qty_kg"))
    )


def compare_to_bottom_up(shop_forecast: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare each shop's direct forecast with the sum of its enriched card totals; the gap is direct - bottom-up."""
    direct = shop_forecast.select(SHOP, F.col(PREDICTED).alias("direct_kg"))
    bottom_up = subtotals(totals, SHOP).select(SHOP, F.col(KG).alias("bottom_up_kg"))
    gap = F.zeroifnull("direct_kg") - F.zeroifnull("bottom_up_kg")
    return direct.join(bottom_up, SHOP, "full").withColumn("gap_kg", gap)


def reconcile_top_down(
    forecast: DataFrame, shop_forecast: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Scale card-level forecasts so that they sum to their shop's direct forecast.

    If all of a shop's cards are forecast at 0, its forecast is split equally between them. Cards at a shop
    without a forecast keep their original values.
    """
    card_totals = materialize(
        with_latest_shop(aggregate_by_card(forecast), transactions)
    )
    shop_totals = (
        card_totals.groupBy(SHOP)
        .agg(F.sum(KG).alias("bottom_up_kg"), F.count("*").alias("cards"))
        .join(shop_forecast.select(SHOP, F.col(PREDICTED).alias("direct_kg")), SHOP)
    )
    share = F.coalesce(F.try_divide(KG, "bottom_up_kg"), 1 / F.col("cards"))
    return join_lookup(card_totals, shop_totals, [SHOP]).select(
        CARD,
        SHOP,
        F.col(KG).alias(PREDICTED),
        F.coalesce(share * F.col("direct_kg"), KG).alias("reconciled_qty_kg"),
    )


def revisions_by_shop(
    new_forecast: DataFrame, old_forecast: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Break down the change between two card-level forecasts into added, dropped and revised kilograms per shop."""
    new_kg, old_kg = F.col("new_kg"), F.col("old_kg")
    combined = new_forecast.select(CARD, F.col(PREDICTED).alias("new_kg")).unionByName(
        old_forecast.select(CARD, F.col(PREDICTED).alias("old_kg")),
        allowMissingColumns=True,
    )
    per_card = combined.groupBy(CARD).agg(
        F.sum(new_kg).alias("new_kg"), F.sum(old_kg).alias("old_kg")
    )
    return (
        with_latest_shop(per_card, transactions)
        .groupBy(SHOP)
        .agg(
            sum_or_zero(old_kg).alias("previous_kg"),
            sum_or_zero(F.when(old_kg.isNull(), new_kg)).alias("added_kg"),
            sum_or_zero(F.when(new_kg.isNull(), old_kg)).alias("dropped_kg"),
            sum_or_zero(new_kg - old_kg).alias("revised_kg"),
            sum_or_zero(new_kg).alias("newest_kg"),
        )
    )


def with_actuals(
    forecasts: DataFrame, transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter forecasts to the months covered by the transaction history and add the actual `total_qty`."""
    observed_months = {
        month.isoformat()[:7]: month for month in month_span(transactions).months()
    }
    evaluable = filter_entity_rows(forecasts, keys).filter(
        F.col(PREDICTION_MONTH).isin(list(observed_months))
    )
    first_month, last_month = evaluable.select(
        F.min(PREDICTION_MONTH), F.max(PREDICTION_MONTH)
    ).collect()[0]
    actuals = monthly_totals(
        filter_month_range(
            filter_dated_rows(transactions),
            observed_months.get(first_month),
            observed_months.get(last_month),
        ),
        keys,
    )
    actuals_lookup = actuals.select(
        *keys, format_month(MONTH).alias(PREDICTION_MONTH), QUANTITY
    )
    return join_lookup(evaluable, actuals_lookup, [*keys, PREDICTION_MONTH]).fillna(
        {QUANTITY: 0.0}
    )


def evaluate_saved_runs(
    runs: DataFrame, transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute totals and error metrics for each saved run whose prediction month has actuals."""
    return (
        with_actuals(runs, transactions, keys)
        .groupBy("saved_at", PREDICTION_MONTH)
        .agg(*evaluation_metrics(QUANTITY, PREDICTED))
    )
