"""Find each card's latest shop and count transitions between shops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import CARD, MONTH, SHOP
from rationcast.operators.panel import filter_dated_rows

# Spark uses hash aggregation for the max of a number, but falls back to sort aggregation for a struct. The date
# and time are therefore encoded as one decimal: days times `_DAY_STEP`, plus the timestamp's seconds. Nulls map
# to sentinel values that sort before any valid date or time.
_DAY_STEP = 10**14
_NO_DAY = -(2**32)
_NO_TIME = -(10**13)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def latest_visit_time() -> Column:
    """Return an aggregate, aliased `moment`, encoding the latest allotment date and its latest time as one decimal."""
    days = F.coalesce(F.unix_date("allotment_date"), F.lit(_NO_DAY)).cast(
        "decimal(10, 0)"
    )
    seconds = F.coalesce(
        (F.col("txn_ts") - F.expr(_EPOCH)).cast("decimal(20, 6)"), F.lit(_NO_TIME)
    )
    return F.max(days * _DAY_STEP + seconds).alias("moment")


def latest_visit() -> Column:
    """Return an aggregate for the latest visit with a non-null shop, as a struct of `latest_visit_time` and shop.

    Visits are ordered by date, time and shop, nulls first, so the result does not depend on row order.
    """
    return F.max(F.when(F.col(SHOP).isNotNull(), F.struct("moment", SHOP)))


def _latest_visits(lines: DataFrame, *keys: str) -> DataFrame:
    visits_df = lines.filter(F.col(CARD).isNotNull() & F.col(SHOP).isNotNull())
    return (
        visits_df.groupBy(*keys, SHOP)
        .agg(latest_visit_time())
        .groupBy(*keys)
        .agg(latest_visit().alias("visit"))
    )


def latest_shops(lines: DataFrame) -> DataFrame:
    """Return each card's most recent shop with the visit date and time. Cards with no recorded shop are excluded."""
    days = F.round(F.col("visit.moment") / _DAY_STEP).cast("decimal(10, 0)")
    seconds = F.col("visit.moment") - days * _DAY_STEP
    return _latest_visits(lines, CARD).select(
        CARD,
        f"visit.{SHOP}",
        F.when(days != _NO_DAY, F.date_from_unix_date(days.cast("int"))).alias(
            "allotment_date"
        ),
        F.when(
            seconds != _NO_TIME, F.expr(_EPOCH) + seconds.cast("interval second")
        ).alias("txn_ts"),
    )


def count_shop_transitions(lines: DataFrame) -> DataFrame:
    """Count shop changes between each card's consecutive observed months, per origin and destination shop."""
    return (
        _latest_visits(filter_dated_rows(lines), CARD, MONTH)
        .withColumn("to_fps", F.col("visit")[SHOP])
        .withColumn(
            "from_fps", F.lag("to_fps").over(Window.partitionBy(CARD).orderBy(MONTH))
        )
        .filter(F.col("from_fps") != F.col("to_fps"))
        .groupBy("from_fps", "to_fps")
        .agg(F.count("*").alias("num_moves"), F.count_distinct(CARD).alias("num_cards"))
    )
