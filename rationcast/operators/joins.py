"""Join helpers for skewed keys.

Most joins in the library need neither helper, because both sides are first aggregated to one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.sources.workspace import materialize

# Keys with more rows than this are salted to spread them across tasks.
HOT_KEY_ROW_THRESHOLD = 10_000

# Maximum number of keys to salt. Any remaining key has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. A lookup just aggregated by the join keys would skip that shuffle and disable skew join optimization,
    so it is rebalanced first. A lookup that is small at runtime is still broadcast.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def join_one_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left-join to a table with an unbounded number of rows per key, salting hot keys.

    AQE cannot split the right side of a left join, so a hot key's right rows get a random salt and its left
    rows are replicated for every salt value.
    """
    right = right.filter(F.col(key).isNotNull())
    hot_key_counts = right.groupBy(key).count().filter(F.col("count") > hot_key_rows)
    hot_keys = [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return left.join(right, key, "left")

    num_salts = F.when(
        F.col(key).isin(hot_keys), left.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    # The salt depends on row order, so checkpoint it to ensure that retried tasks see the same values.
    salted_right = materialize(
        right.withColumn("_slice", (F.rand(seed=0) * num_salts).cast("int"))
    )
    replicated_left = left.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = replicated_left.join(
        salted_right.withColumn("_matched", F.lit(True)).hint("merge"),
        [key, "_slice"],
        "left",
    )
    return joined.filter(F.col("_matched") | (num_salts == 1)).drop(
        "_slice", "_matched"
    )
