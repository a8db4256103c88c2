"""Household features derived from the members table and the card register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.domain import CARD, CARD_TYPE, HOUSEHOLD_SIZE
from rationcast.functions.labels import encode_card_type
from rationcast.operators.joins import join_lookup, join_one_to_many

# Inclusive age range for adults. Younger members count as children and older members as elderly.
ADULT_AGE_RANGE = (18, 60)

# Household feature columns used by card-level models.
HOUSEHOLD_FEATURES = (
    "num_members",
    "avg_age",
    "gender_ratio",
    "num_children",
    "num_adults",
    "num_elderly",
    "card_type_encoded",
    "no_of_members",
)


def aggregate_demographics(members: DataFrame) -> DataFrame:
    """Aggregate household size, age and gender statistics per card. Null ages are excluded from all age bands."""
    age, gender = F.col("age"), F.col("gender")
    min_adult_age, max_adult_age = ADULT_AGE_RANGE
    num_members = F.count("member_id")
    num_females = F.count_if(gender == "Female")
    return (
        members.filter(F.col(CARD).isNotNull())
        .groupBy(CARD)
        .agg(
            num_members.alias("num_members"),
            F.avg(age).alias("avg_age"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
            num_females.alias("num_females"),
            F.count_if(gender == "Male").alias("num_males"),
            F.try_divide(num_females, num_members).alias("gender_ratio"),
            F.count_if(age < min_adult_age).alias("num_children"),
            F.count_if(age.between(min_adult_age, max_adult_age)).alias("num_adults"),
            F.count_if(age > max_adult_age).alias("num_elderly"),
        )
    )


def attach_household_features(
    panel: DataFrame, members: DataFrame, cards: DataFrame
) -> DataFrame:
    """Add demographics, card type and registered household size. Duplicate registrations duplicate a card's rows."""
    with_demographics = panel.join(aggregate_demographics(members), CARD, "left")
    enriched = join_one_to_many(
        with_demographics, cards.select(CARD, CARD_TYPE, HOUSEHOLD_SIZE), CARD
    )
    return enriched.withColumn("card_type_encoded", encode_card_type(F.col(CARD_TYPE)))


def distinct_card_types(cards: DataFrame) -> DataFrame:
    """Return the distinct (card, type) pairs in the register. A card registered under two types has two rows."""
    return cards.filter(F.col(CARD).isNotNull()).select(CARD, CARD_TYPE).distinct()


def attach_card_type(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the card type to each transaction, producing one row per registered type, or a null type if unmatched."""
    return join_lookup(transactions, distinct_card_types(cards), [CARD]).select(
        *transactions.columns, CARD_TYPE
    )
