"""Bottom-up views of a card-level forecast, and reconciliation checks on their totals.

The views aggregate *enriched totals*: `total_qty_kg` and `num_cards` (the forecast row count) per card, joined
to the card's type and shop. Aggregating before joining avoids skew from cards with many rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD,
    CARD_TYPE,
    CARD_TYPES,
    DEFAULT_CARD_TYPE,
    KG,
    MONTH,
    PREDICTED,
    PREDICTION_MONTH,
    SHOP,
    UNKNOWN_SHOP,
)
from rationcast.errors import ReconciliationError
from rationcast.functions.labels import card_type_name
from rationcast.functions.numbers import is_close, desc_rounded, sum_or_zero
from rationcast.operators.households import distinct_card_types
from rationcast.operators.joins import join_lookup
from rationcast.operators.panel import fill_unknown_shop
from rationcast.operators.ranking import rank_top_k
from rationcast.operators.shops import latest_shops

# Display labels for the overall summary metrics, in report order.
OVERALL_LABELS = {
    "total_predicted_qty_kg": "Total Predicted Quantity (kg)",
    "total_cards": "Total Cards",
    "total_fps": "Total FPS Shops",
    "avg_per_fps": "Average per FPS (kg)",
    "avg_per_card": "Average per Card (kg)",
}

# Value of the shop column in the totals row of a shop matrix.
TOTAL_ROW_LABEL = "TOTAL"


def build_master_table(
    forecast: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the drill-down table for all views: each forecast row with its card's type and latest shop.

    A card registered under two types appears under both with its full forecast.
    """
    card_attributes = distinct_card_types(cards).join(
        latest_shops(transactions).select(CARD, SHOP), CARD, "full"
    )
    enriched = join_lookup(forecast, card_attributes, [CARD]).fillna(
        {CARD_TYPE: DEFAULT_CARD_TYPE, SHOP: UNKNOWN_SHOP}
    )
    return enriched.withColumn("has_known_shop", F.col(SHOP) != UNKNOWN_SHOP)


def filter_known_shops(master: DataFrame) -> DataFrame:
    """Keep only rows with a known shop."""
    return master.filter(F.col(SHOP) != UNKNOWN_SHOP)


def aggregate_by_card(forecast: DataFrame) -> DataFrame:
    """Aggregate a forecast to one row per card. Rows with a null card form a single group."""
    return forecast.groupBy(CARD).agg(
        F.sum(PREDICTED).alias(KG),
        F.count("*").alias("num_cards"),
        F.max(PREDICTION_MONTH).alias(PREDICTION_MONTH),
    )


def with_card_type(totals: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the card type, producing one row per registered type and using the default if there is none."""
    return totals.join(distinct_card_types(cards), CARD, "left").fillna(
        {CARD_TYPE: DEFAULT_CARD_TYPE}
    )


def with_latest_shop(totals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add each card's most recently used shop, defaulting to `UNKNOWN`."""
    return fill_unknown_shop(
        totals.join(latest_shops(transactions).select(CARD, SHOP), CARD, "left")
    )


def build_enriched_totals(
    forecast: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build per-card totals with card type and latest shop. All views are derived from this table."""
    return with_latest_shop(
        with_card_type(aggregate_by_card(forecast), cards), transactions
    )


def _sum_aggregates() -> list[Column]:
    return [sum_or_zero(KG).alias(KG), sum_or_zero("num_cards").alias("num_cards")]


def with_card_average(view: DataFrame) -> DataFrame:
    """Add `avg_per_card`, null where there are no cards."""
    return view.withColumn("avg_per_card", F.try_divide(KG, "num_cards"))


def subtotals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum kilograms and card counts by `keys`, or return the grand total if no keys are given."""
    return totals.groupBy(*keys).agg(*_sum_aggregates())


def shop_coverage(totals: DataFrame) -> DataFrame:
    """Count all cards and cards with a known shop per card type, plus an overall row with a null type."""
    num_with_shop = F.when(F.col(SHOP) != UNKNOWN_SHOP, F.col("num_cards"))
    counts = [sum_or_zero(name).alias(name) for name in ("num_cards", "num_with_shop")]
    by_type = (
        totals.withColumn("num_with_shop", num_with_shop)
        .groupBy(CARD_TYPE)
        .agg(*counts)
    )
    return by_type.unionByName(by_type.select(counts), allowMissingColumns=True)


def overall_summary(totals: DataFrame) -> DataFrame:
    """Return one row with the grand total, card and shop counts, and averages; all are 0 for an empty forecast."""
    total_kg = sum_or_zero(KG)
    num_cards = sum_or_zero("num_cards")
    num_shops = F.count("*")
    return subtotals(totals, SHOP).select(
        total_kg.alias("total_predicted_qty_kg"),
        num_cards.alias("total_cards"),
        num_shops.alias("total_fps"),
        F.zeroifnull(F.try_divide(total_kg, num_shops)).alias("avg_per_fps"),
        F.zeroifnull(F.try_divide(total_kg, num_cards)).alias("avg_per_card"),
    )


def labelled_overall_summary(totals: DataFrame) -> DataFrame:
    """Unpivot `overall_summary` into `metric` and `value` columns, using display labels."""
    metrics = overall_summary(totals).select(
        [
            F.col(name).cast("double").alias(label)
            for name, label in OVERALL_LABELS.items()
        ]
    )
    return metrics.unpivot([], None, "metric", "value")


def by_card_type(totals: DataFrame) -> DataFrame:
    """Return kilograms, card count and percentage share per card type, sorted by descending quantity."""
    view = subtotals(totals, CARD_TYPE)
    share_pct = F.try_divide(F.col(KG), view.select(F.sum(KG)).scalar()) * 100
    return (
        with_card_average(view)
        .withColumns(
            {"share_pct": share_pct, "card_type_name": card_type_name(F.col(CARD_TYPE))}
        )
        .orderBy(desc_rounded(KG), CARD_TYPE)
    )


def by_shop(totals: DataFrame) -> DataFrame:
    """Return kilograms and card count per shop, sorted by descending quantity."""
    return with_card_average(subtotals(totals, SHOP)).orderBy(desc_rounded(KG), SHOP)


def by_shop_and_card_type(totals: DataFrame) -> DataFrame:
    """Return kilograms and card count per shop and card type, sorted by shop, then descending quantity."""
    return subtotals(totals, SHOP, CARD_TYPE).orderBy(SHOP, desc_rounded(KG), CARD_TYPE)


def top_shops(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` shops by forecast quantity, plus one row aggregating the remaining shops, if any."""
    shop_totals = subtotals(totals, SHOP)
    top_k = rank_top_k(with_card_average(shop_totals), [desc_rounded(KG), SHOP], k)
    others = subtotals(shop_totals.join(top_k, SHOP, "left_anti")).filter(
        F.col("num_cards") > 0
    )
    return top_k.unionByName(
        others.withColumn("rank_no", F.lit(k + 1)), allowMissingColumns=True
    )


def _card_type_column_name(card_type: str) -> str:
    return f"{card_type.lower()}_kg"


def shop_matrix(totals: DataFrame, types: Sequence[str] = CARD_TYPES) -> DataFrame:
    """Pivot to one row per shop and one column per card type in `types`. `fps_total` sums only those columns."""
    pivot_exprs = {
        _card_type_column_name(name): sum_or_zero(
            F.when(F.col(CARD_TYPE) == name, F.col(KG))
        )
        for name in types
    }
    matrix = totals.groupBy(SHOP).agg(
        *(expr.alias(column) for column, expr in pivot_exprs.items())
    )
    return matrix.withColumn("fps_total", reduce(add, map(F.col, pivot_exprs)))


def compute_totals_row(matrix: DataFrame) -> DataFrame:
    """Return one row with the column sums of a shop matrix."""
    sums = (
        sum_or_zero(column).alias(column) for column in matrix.columns if column != SHOP
    )
    return matrix.select(F.lit(TOTAL_ROW_LABEL).alias(SHOP), *sums)


def with_totals_row(matrix: DataFrame) -> DataFrame:
    """Append a totals row to a shop matrix, flagged by `is_total` in case its label collides with a shop name."""
    shop_rows = matrix.withColumn("is_total", F.lit(False))
    combined = shop_rows.unionByName(
        compute_totals_row(matrix).withColumn("is_total", F.lit(True))
    )
    return combined.select(SHOP, "is_total", *matrix.drop(SHOP).columns)


def top_shops_with_totals(matrix: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` rows of a shop matrix, plus a totals row for all shops with `rank_no` 0."""
    top_k = rank_top_k(matrix, [desc_rounded("fps_total"), SHOP], k)
    return top_k.unionByName(compute_totals_row(matrix).withColumn("rank_no", F.lit(0)))


def cross_check_card_types(
    matrix: DataFrame, type_view: DataFrame, types: Sequence[str] = CARD_TYPES
) -> DataFrame:
    """Compare each card type's column total in the shop matrix with its row in the card type view."""
    type_totals = F.array(
        *(
            F.struct(
                F.lit(name).alias(CARD_TYPE),
                F.col(_card_type_column_name(name)).alias("matrix_kg"),
            )
            for name in types
        )
    )
    return (
        compute_totals_row(matrix)
        .select(F.inline(type_totals))
        .join(type_view.select(CARD_TYPE, F.col(KG).alias("breakdown_kg")), CARD_TYPE)
        .withColumn("is_match", is_close(F.col("matrix_kg"), F.col("breakdown_kg")))
    )


def reconcile(
    totals: DataFrame, views: Mapping[str, DataFrame], forecast: DataFrame | None = None
) -> DataFrame:
    """Return one row with `grand_total`, the sum of each named view, and an `all_match` flag.

    If the raw forecast is given, also include `forecast_total` and `matches_forecast`. Cards registered under
    two types inflate every view equally, so only this comparison detects the double counting.
    """
    sources = {"grand_total": totals, **views}
    if forecast is not None:
        sources["forecast_total"] = forecast.select(F.col(PREDICTED).alias(KG))
    combined = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("part"), KG) for name, df in sources.items()),
    )
    sums = combined.select(
        [
            sum_or_zero(F.when(F.col("part") == name, F.col(KG))).alias(name)
            for name in sources
        ]
    )

    def matches_grand_total(name: str) -> Column:
        return is_close(F.col(name), F.col("grand_total"))

    result = sums.withColumn("all_match", reduce(and_, map(matches_grand_total, views)))
    return (
        result
        if forecast is None
        else result.withColumn(
            "matches_forecast", matches_grand_total("forecast_total")
        )
    )


def require_reconciled(reconciliation: DataFrame) -> dict:
    """Return the `reconcile` result as a dict, raising `ReconciliationError` if a view differs from the grand total."""
    result = reconciliation.collect()[0].asDict()
    if not result["all_match"]:
        raise ReconciliationError(
            f"A view does not add up to the grand total: {result}"
        )
    return result


def combine_history_and_forecast(history: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the forecast's grand total to the monthly history, unless the forecast is empty."""
    history_rows = history.select(
        MONTH, F.lit("Historical").alias("status"), KG, "num_cards"
    )
    forecast_row = totals.select(
        F.max(PREDICTION_MONTH).alias(MONTH),
        F.lit("FORECAST").alias("status"),
        *_sum_aggregates(),
    )
    return with_card_average(
        history_rows.unionByName(forecast_row.filter(F.col("num_cards") > 0))
    )
