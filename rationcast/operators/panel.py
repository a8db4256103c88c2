"""Aggregate transaction lines into monthly time series at any entity level."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import CARD, COMMODITY, MONTH, QUANTITY, SHOP, UNKNOWN_SHOP
from rationcast.functions.months import MonthSpan, calendar_months_between
from rationcast.functions.numbers import net_sum

MEASURES = (QUANTITY, "num_transactions", "num_commodities")

# Commodity codes from 0 through this value are tracked in a 64-bit bitmask.
LAST_BIT_CODE = 63

# Target number of panel rows, including all features, for each task to sort and write.
PANEL_TASK_ROWS = 250_000


def month_span(df: DataFrame) -> MonthSpan:
    """Return the span from the earliest to the latest month in the data."""
    return MonthSpan.covering(df.select(F.min(MONTH), F.max(MONTH)).collect()[0])


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null month."""
    return df.filter(F.col(MONTH).isNotNull())


def filter_month_range(
    lines: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Drop lines allotted before the month of `first` or after the month of `last`. Undated lines are kept.

    Use this to forecast as of an earlier month, or to stop one mistyped year from extending every series.
    """
    allotment_date = F.col("allotment_date")
    if first is not None:
        lines = lines.filter(
            allotment_date.isNull() | (allotment_date >= first.replace(day=1))
        )
    if last is not None:
        lines = lines.filter(
            allotment_date.isNull() | (allotment_date <= F.last_day(F.lit(last)))
        )
    return lines


def fill_unknown_shop(df: DataFrame) -> DataFrame:
    """Replace null shops with `UNKNOWN` so that their demand is still included in planning."""
    return df.fillna({SHOP: UNKNOWN_SHOP})


def filter_entity_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill a null shop key with `UNKNOWN` and drop rows where any other key is null."""
    if SHOP in keys:
        df = fill_unknown_shop(df)
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def monthly_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `total_qty` per entity and observed month. Undated lines are grouped under a null month."""
    return (
        filter_entity_rows(lines, keys)
        .groupBy(*keys, MONTH)
        .agg(net_sum("qty").alias(QUANTITY))
    )


def preaggregate_transactions(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate lines to one row per key, month and transaction, for computing exact distinct counts.

    Two distinct counts in one aggregation make Spark expand every line into three rows. To avoid this,
    commodities are tracked in a bitmask. Only codes outside its range need an extra row, as `other_code`.
    """
    fits_bitmask = F.col(COMMODITY).between(0, LAST_BIT_CODE)
    is_extra = F.col("is_extra")
    exploded_df = lines.withColumn(
        "is_extra",
        F.explode(
            F.when(~fits_bitmask, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    partials_df = exploded_df.select(
        *keys,
        MONTH,
        F.when(~is_extra, F.col("txn_no")).alias("txn_no"),
        F.when(is_extra, F.col(COMMODITY)).alias("other_code"),
        F.when(~is_extra, F.col("qty")).alias("qty"),
        F.when(fits_bitmask, F.expr(f"shiftleft(1L, {COMMODITY})")).alias("code_bits"),
    )
    return merge_partial_aggregates(partials_df, keys)


def merge_partial_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates, e.g. from several batches, back into one row per transaction."""
    return partials_df.groupBy(*keys, MONTH, "txn_no", "other_code").agg(
        net_sum("qty").alias("qty"), F.bit_or("code_bits").alias("code_bits")
    )


def finalize_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the three `MEASURES` per entity and month from merged partial aggregates."""
    bitmask_count = F.coalesce(F.bit_count(F.bit_or("code_bits")), F.lit(0))
    return partials_df.groupBy(*keys, MONTH).agg(
        net_sum("qty").alias(QUANTITY),
        F.count("txn_no").alias("num_transactions"),
        (bitmask_count + F.count("other_code")).alias("num_commodities"),
    )


def monthly_consumption(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `monthly_totals`, with exact counts of distinct transactions and commodities."""
    return finalize_aggregates(
        preaggregate_transactions(filter_entity_rows(lines, keys), keys), keys
    )


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], span: MonthSpan
) -> DataFrame:
    """Return one row per entity and month of the span, filling missing months with 0.

    Each existing row also generates the missing months after it, which avoids building, shuffling or joining
    an entity-by-month grid. A task sees at most one row per entity and month regardless of line count, and
    the result stays partitioned by entity, as the feature windows require.
    """
    measure_cols = [name for name in monthly_df.columns if name not in (*keys, MONTH)]
    position = F.col("position")
    entity_window = Window.partitionBy(*keys).orderBy(position)
    # Undated rows get position -1: the entity is included, but their measures are not assigned to any month.
    ranges_df = (
        monthly_df.withColumn(
            "position",
            F.coalesce(calendar_months_between(MONTH, span.from_first()), F.lit(-1)),
        )
        .withColumns(
            {
                "start": F.when(
                    F.lag(position).over(entity_window).isNull() | (position < 0), 0
                ).otherwise(position),
                "stop": F.least(F.lead(position).over(entity_window), F.lit(len(span)))
                - 1,
            }
        )
        .filter(F.col("start") <= F.col("stop"))
    )
    offset = F.col("offset")
    return ranges_df.withColumn(
        "offset", F.explode(F.sequence("start", "stop"))
    ).select(
        *keys,
        span.from_first(offset).alias(MONTH),
        *(
            F.when(offset == position, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def quantity_panel(
    lines: DataFrame, keys: Sequence[str], span: MonthSpan | None = None
) -> DataFrame:
    """Build the dense `total_qty` panel: one row per entity and month of the full history (or of `span`)."""
    return fill_missing_months(
        monthly_totals(lines, keys), keys, month_span(lines) if span is None else span
    )


def repartitioned_quantity_panel(
    lines: DataFrame, keys: Sequence[str], span: MonthSpan | None = None
) -> DataFrame:
    """Build `quantity_panel` with bounded partition sizes, for use before adding many feature columns.

    Adaptive query execution sizes partitions from the small monthly totals and cannot account for later growth.
    The approximate entity count only affects the number of partitions.
    """
    span = month_span(lines) if span is None else span
    spark = lines.sparkSession
    monthly_df = monthly_totals(lines, keys)
    n_entities = lines.select(F.approx_count_distinct(F.xxhash64(*keys))).collect()[0][
        0
    ]
    n_partitions = math.ceil(n_entities * len(span) / PANEL_TASK_ROWS)
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions > min(n_shuffle_partitions, spark.sparkContext.defaultParallelism):
        # Keep at least the configured partition count and co-locate each card, or the household join shuffles wide rows.
        monthly_df = monthly_df.repartition(
            max(n_partitions, n_shuffle_partitions), *([CARD] if CARD in keys else keys)
        )
    return fill_missing_months(monthly_df, keys, span)


def consumption_panel(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the dense panel of quantities, transaction counts and commodity counts."""
    return fill_missing_months(
        monthly_consumption(lines, keys), keys, month_span(lines)
    )


def month_grid(entities_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return one row per entity for each of the given months."""
    return entities_df.withColumn(
        MONTH, F.explode(F.lit(list(months)).cast("array<date>"))
    )
