"""Clean and validate transactions before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import CARD
from rationcast.operators.joins import join_lookup
from rationcast.sources.schemas import coerce
from rationcast.sources.workspace import store

CLEAN = "clean"


def _normalized_card_number() -> Column:
    """Return the card number without surrounding spaces or leading zeros, or null if it is not all digits."""
    return F.when(
        F.col(CARD).rlike(r"\A *+[0-9]++ *\z"), F.ltrim(F.trim(CARD), F.lit("0"))
    ).alias("card_digits")


def repair_card_numbers(transactions_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Replace each card number with its unique match in the register, ignoring leading zeros and surrounding spaces.

    Repaired rows keep their original number in `delivered_card_no`, which is null for all other rows.
    The repair mapping is computed once per distinct number and materialised. It is usually small enough to broadcast
    even when the register is not, which avoids shuffling the transactions.
    """
    candidates = cards_df.select(CARD).distinct().groupBy(_normalized_card_number())
    candidates = candidates.agg(
        F.min(CARD).alias("registered"), F.count("*").alias("spellings")
    )
    unambiguous_df = candidates.filter(F.col("spellings") == 1).drop("spellings")
    card_numbers_df = (
        transactions_df.select(CARD).distinct().select(CARD, _normalized_card_number())
    )
    matched_df = join_lookup(card_numbers_df, unambiguous_df, ["card_digits"], "inner")
    repairs_df = store(
        matched_df.filter(F.col("registered") != F.col(CARD)).select(
            CARD, "registered"
        ),
        "card-repairs",
    )
    original_card_no = F.when(F.col("registered").isNotNull(), F.col(CARD))
    return (
        transactions_df.join(repairs_df, CARD, "left")
        .select(*transactions_df.columns, "registered")
        .withColumns(
            {
                CARD: F.coalesce("registered", CARD),
                "delivered_card_no": original_card_no,
            }
        )
        .drop("registered")
    )


def with_line_status(transactions_df: DataFrame) -> DataFrame:
    """Add a `status` column with the first failed check (`no_card`, `no_month`, `bad_qty`), or `clean` if all pass."""
    quantity = coerce(F.col("qty"), dict(transactions_df.dtypes)["qty"], "double")
    required_cols = {
        "no_card": F.col(CARD),
        "no_month": F.col("allotment_date"),
        "bad_qty": quantity,
    }
    null_checks = (
        F.when(column.isNull(), status) for status, column in required_cols.items()
    )
    return transactions_df.withColumn("status", F.coalesce(*null_checks, F.lit(CLEAN)))
