"""Detect cards that share members and may therefore collect duplicate rations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.domain import CARD, KG
from rationcast.operators.components import connected_components
from rationcast.operators.joins import join_lookup
from rationcast.sources.workspace import store


def find_linked_card_groups(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each card that shares a member with another, with its connected component and total kilograms.

    Each of a member's cards is linked only to that member's lowest card ID. This gives the same components as
    linking all pairs with just one edge per membership, and lets each member be counted on exactly one card.
    """
    memberships = members.select(CARD, "member_id").dropna().distinct()
    member_stats = memberships.groupBy("member_id").agg(
        F.min(CARD).alias("least_card"), F.count("*").alias("cards")
    )
    memberships = store(
        join_lookup(memberships, member_stats, ["member_id"]), "listings"
    )
    edges = memberships.select(
        F.col(CARD).alias("one"), F.col("least_card").alias("other")
    )

    card_stats = memberships.groupBy(CARD).agg(
        F.count("*").alias("num_members"),
        F.count_if(F.col("cards") > 1).alias("num_shared"),
        F.count_if(F.col(CARD) == F.col("least_card")).alias("counted_here"),
    )
    linked_cards = store(
        card_stats.join(
            connected_components(edges).withColumnRenamed("node", CARD), CARD
        ),
        "linked-cards",
    )
    group_stats = linked_cards.groupBy("component").agg(
        F.min(CARD).alias("group_card_no"),
        F.count("*").alias("group_cards"),
        F.sum("counted_here").alias("group_members"),
    )
    card_totals = (
        transactions.join(linked_cards, CARD, "left_semi")
        .groupBy(CARD)
        .agg(F.sum("qty").alias(KG))
    )
    return (
        join_lookup(linked_cards, group_stats, ["component"])
        .join(card_totals, CARD, "left")
        .select(
            CARD,
            *group_stats.columns[1:],
            "num_members",
            "num_shared",
            F.zeroifnull(KG).alias(KG)
        )
    )
