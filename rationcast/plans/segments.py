"""Segment statistics job: monthly consumption for a single card type."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.domain import CARD, CARD_TYPE
from rationcast.operators.ranking import exact_median
from rationcast.operators.summaries import allotments_of_type, lines_per_card_type
from rationcast.sources import files
from rationcast.sources.snapshots import write_csv
from rationcast.sources.workspace import materialize, create_small_df

logger = logging.getLogger(__name__)

STATISTICS_SCHEMA = "card_type string, num_lines bigint, mean_kg double, median_kg double, std_kg double, num_cards bigint"


def save_segment_statistics(
    lines: DataFrame, cards: DataFrame, output_path: str, card_type: str = "A"
) -> DataFrame:
    """Compute a card type's mean, median and sample standard deviation of kilograms per card and allotment date.

    The single-row result is saved as CSV at `output_path`. If the type has no lines, it is empty and is not saved.
    """
    spark = lines.sparkSession
    type_counts_df = lines_per_card_type(lines, cards)
    is_type_missing = F.col(CARD_TYPE).isNull()
    line_counts = dict(
        type_counts_df.filter(
            is_type_missing | (F.col(CARD_TYPE) == card_type)
        ).collect()
    )
    if None in line_counts:
        logger.warning("%d transaction lines have no card type", line_counts[None])
    if card_type not in line_counts:
        logger.warning("Card type %r has no lines", card_type)
        for row in (
            type_counts_df.filter(~is_type_missing)
            .orderBy(F.desc("num_lines"), CARD_TYPE)
            .toLocalIterator()
        ):
            logger.warning("Card type %r is present, with %d lines", *row)
        return create_small_df(spark, [], STATISTICS_SCHEMA)

    allotments_df = materialize(
        allotments_of_type(lines, cards, card_type).select(CARD, "kg")
    )
    aggregates_df = allotments_df.select(
        F.avg("kg").alias("mean_kg"),
        F.stddev_samp("kg").alias("std_kg"),
        F.count_distinct(CARD).alias("num_cards"),
    )
    stats = {
        "card_type": card_type,
        "num_lines": line_counts[card_type],
        "median_kg": exact_median(allotments_df, "kg"),
    }
    stats_df = create_small_df(
        spark, [stats | aggregates_df.collect()[0].asDict()], STATISTICS_SCHEMA
    )
    with files.publishing(spark, output_path) as staging_path:
        write_csv(stats_df, staging_path)
    return stats_df
