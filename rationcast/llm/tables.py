"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rationcast.sources.workspace import store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's internal columns."""
    return documents.select(document_id(), document_text().alias("text"))


def row_key() -> Column:
    """Return a compact key that distinguishes rows even if `doc_id` is null or not unique. Duplicate rows share it."""
    # Both fields are nullable to match a stored key. Otherwise a join would cast the key and reshuffle the texts.
    text = F.col("text").cast("string")
    return F.struct(
        document_id(), F.when(text.isNotNull(), F.xxhash64(text)).alias("text_hash")
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size so that rows of 1 MB or more are sent to Python one at a time.

    Both the JVM and the Python worker hold a full batch in memory.
    """
    return _override_conf(spark, _MAX_BATCH_BYTES_CONF, "1m")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete a query's shuffle files when it ends, instead of at a later garbage collection.

    Use this for pipelines that materialize every step, so that only one step's shuffle files are on disk at a time.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def deduplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate by `row_key`, returning the key and the full record as a `row` struct.

    Duplicates are reduced map-side before the texts are shuffled, and a join on `row_key` needs no second shuffle.
    Ties between rows that differ only in other columns are broken deterministically by a hash of those columns.
    """
    keyed = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return (
        keyed.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def select_rows_by_key(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full row of `documents` for each `row_key` in `selected`."""
    keys = selected.select("row_key").distinct()
    return deduplicate_rows(documents).join(keys, "row_key").select("row.*")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums, including the current row, grouped by the `per` columns and ordered by `order_by`.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned evenly, each range
    is summed independently, and only the per-range totals are accumulated across a group.
    """
    partitioned = df.repartitionByRange(*per, *order_by)
    partitioned = store(
        partitioned.withColumn(
            "_range", F.struct(*per, F.spark_partition_id().alias("_number"))
        ),
        "ranges",
    )

    preceding_ranges = Window.partitionBy(
        *(f"_range.{column}" for column in per)
    ).orderBy("_range._number")
    preceding_ranges = preceding_ranges.rowsBetween(Window.unboundedPreceding, -1)
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    range_offsets = range_totals.select(
        "_range", *(F.sum(name).over(preceding_ranges).alias(name) for name in totals)
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.zeroifnull(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(range_offsets, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
