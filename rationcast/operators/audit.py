"""Data quality checks on the input tables, used to assess forecast reliability."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import CARD, CARD_TYPE, CARD_TYPES, QUANTITY, SHOP
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    monthly_totals,
)
from rationcast.sources.tables import Inputs


def profile_inputs(inputs: Inputs) -> DataFrame:
    """Return row and distinct card counts for each input, plus the allotment date range of the transactions."""
    null_date = F.lit(None).cast("date")
    sources = (
        ("transactions", inputs.transactions, F.col("allotment_date")),
        ("members", inputs.members, null_date),
        ("cards", inputs.cards, null_date),
    )
    profiles = (
        df.select(
            F.lit(name).alias("input_name"),
            F.count("*").alias("num_rows"),
            F.count_distinct(CARD).alias("num_cards"),
            F.min(date_col).alias("first_allotment_date"),
            F.max(date_col).alias("last_allotment_date"),
        )
        for name, df, date_col in sources
    )
    return reduce(DataFrame.unionByName, profiles)


def find_card_issues(inputs: Inputs) -> DataFrame:
    """Check the inputs for inconsistencies and return one row per card and issue."""
    card_type = F.col(CARD_TYPE)
    history_df = (
        filter_entity_rows(inputs.transactions, [CARD])
        .groupBy(CARD)
        .agg(F.count(SHOP).alias("lines_with_shop"))
    )
    households_df = (
        filter_entity_rows(inputs.members, [CARD])
        .groupBy(CARD)
        .agg(F.count("*").alias("members"))
    )
    register_df = (
        filter_entity_rows(inputs.cards, [CARD])
        .groupBy(CARD)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(card_type).alias("types"),
            F.count_if(card_type.isin(*CARD_TYPES)).alias("official_entries"),
        )
    )
    has_history = F.col("lines_with_shop").isNotNull()
    is_registered = F.col("entries").isNotNull()
    issue_conditions = {
        "not_registered": has_history & ~is_registered,
        "no_members": has_history & F.col("members").isNull(),
        "no_shop": F.col("lines_with_shop") == 0,
        "no_history": is_registered & ~has_history,
        "repeated_card": F.col("entries") > 1,
        "conflicting_type": F.col("types") > 1,
        "unknown_type": F.col("official_entries") < F.col("entries"),
    }
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        history_df.join(households_df, CARD, "left")
        .join(register_df, CARD, "full")
        .select(CARD, F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def find_outlier_months(transactions_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return card-months whose total is at least `factor` times the median of that card's active months.

    Most are decimal point errors, and each one distorts the card's lag features for the next six months.
    """
    return (
        monthly_totals(filter_dated_rows(transactions_df), [CARD])
        .filter(F.col(QUANTITY) > 0)
        .withColumn(
            "usual_qty", F.percentile(QUANTITY, 0.5).over(Window.partitionBy(CARD))
        )
        .filter(F.col(QUANTITY) >= F.col("usual_qty") * factor)
    )
