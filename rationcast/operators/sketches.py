"""Approximate aggregations that shuffle bounded-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import CARD, CARD_TYPE, KG, MONTH, QUANTITY, SHOP
from rationcast.functions.months import format_month
from rationcast.functions.numbers import sum_or_zero
from rationcast.operators.households import distinct_card_types
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    monthly_totals,
)

# 2**14 HyperLogLog registers: a standard error of about 0.8% in at most 16 KB. Small sets take far less.
SKETCH_BITS = 14

# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 50, 90, 99)


def _sketch_agg(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. They are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def estimated_history(lines: DataFrame) -> DataFrame:
    """Compute exact kilograms and approximate distinct transactions and cards per month, plus an `ALL` total row."""
    monthly_df = (
        filter_dated_rows(lines)
        .groupBy(MONTH)
        .agg(
            F.sum("qty").alias(KG),
            _sketch_agg("txn_no").alias("transactions"),
            _sketch_agg(CARD).alias("cards"),
        )
    )
    return (
        monthly_df.rollup(MONTH)
        .agg(
            sum_or_zero(KG).alias(KG),
            F.hll_sketch_estimate(F.hll_union_agg("transactions")).alias(
                "approx_transactions"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
        )
        .withColumn(MONTH, F.coalesce(format_month(MONTH), F.lit("ALL")))
    )


def estimated_active_cards(lines: DataFrame, months: int = 3) -> DataFrame:
    """Estimate distinct cards over the trailing `months` calendar months, per shop and observed month."""
    trailing_window = (
        Window.partitionBy(SHOP)
        .orderBy(F.year(MONTH) * 12 + F.month(MONTH))
        .rangeBetween(1 - months, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("cards").over(trailing_window))
    return (
        filter_entity_rows(filter_dated_rows(lines), [SHOP, CARD])
        .groupBy(SHOP, MONTH)
        .agg(F.count("*").alias("num_lines"), _sketch_agg(CARD).alias("cards"))
        .select(SHOP, MONTH, "num_lines", estimate.alias(f"approx_cards_{months}m"))
    )


def estimated_quantiles(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate `PERCENTILES` of monthly card totals per card type."""
    quantiles = F.percentile_approx(
        QUANTITY, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        monthly_totals(filter_dated_rows(lines), [CARD])
        .join(distinct_card_types(cards).filter(F.col(CARD_TYPE).isNotNull()), CARD)
        .groupBy(CARD_TYPE)
        .agg(
            F.count("*").alias("num_card_months"),
            F.avg(QUANTITY).alias("mean_kg"),
            *(
                quantiles[index].alias(f"p{p}_kg")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )
