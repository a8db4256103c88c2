"""Top-k rankings and exact order statistics that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.sources.workspace import materialize


def rank_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with their `rank_no`. Each task keeps its local top `k`; only the final `k` are ranked."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` collects every distinct value in one task. This function range-partitions the
    value counts instead, then uses the partition totals to find the one or two that contain the middle values.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("copies"))
    )
    partitioned_df = materialize(
        counts_df.repartitionByRange(column).withColumn("range", F.spark_partition_id())
    )
    partition_sizes = sorted(
        partitioned_df.groupBy("range").agg(F.sum("copies")).collect()
    )
    total = sum(size for _, size in partition_sizes)
    if total == 0:
        return None

    def locate_rank(rank: int) -> tuple[int, int]:
        for partition_id, size in partition_sizes:
            if rank <= size:
                break
            rank -= size
        return partition_id, rank

    median_positions = [locate_rank((total + 1) // 2), locate_rank(total // 2 + 1)]
    cumulative_df = partitioned_df.filter(
        F.col("range").isin([partition_id for partition_id, _ in median_positions])
    ).withColumn(
        "reached", F.sum("copies").over(Window.partitionBy("range").orderBy(column))
    )
    lower, upper = (
        F.min(
            F.when(
                (F.col("range") == partition_id) & (F.col("reached") >= rank),
                F.col(column),
            )
        )
        for partition_id, rank in median_positions
    )
    return cumulative_df.select(lower / 2 + upper / 2).collect()[0][0]
