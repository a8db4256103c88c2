"""Queries that ingest, validate and persist the inputs.

Stateful queries write to `state_dir`, and reruns against the same directory are idempotent. Without `state_dir`, they
start from an empty directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import CARD, KG, MONTH, QUANTITY
from rationcast.functions.months import truncate_to_month
from rationcast.functions.numbers import sum_or_zero, to_number
from rationcast.operators.audit import (
    find_card_issues,
    find_outlier_months,
    profile_inputs,
)
from rationcast.plans.incremental import PanelTable
from rationcast.plans.ingest import (
    DeliveryStore,
    sync_history,
    clean_history,
    replace_typed_history,
)
from rationcast.sources import tables
from rationcast.sources.deliveries import validate_files, lines_from_table
from rationcast.sources.history import split_batches
from rationcast.sources.schemas import BATCH_DATE, typed_transactions
from rationcast.sources.snapshots import (
    export_runs,
    find_latest_snapshot,
    read_forecast,
)
from rationcast.sources.workspace import new_work_folder


def _load(
    spark: SparkSession, data_dir: str, kind: str, state_dir: str | None
) -> DataFrame:
    store = DeliveryStore(spark, state_dir or new_work_folder(spark, "loaded"))
    store.load_table(tables.read_table(spark, data_dir, tables.CSV_FILES_TABLE), kind)
    return store.records(kind)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file before a run, reporting its status, rejection reason and count of unparseable numbers."""
    return validate_files(
        lines_from_table(tables.read_table(spark, data_dir, tables.CSV_FILES_TABLE))
    )


def load_transactions_csv(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the transaction files. Invalid numbers become null; a file with an invalid date is rejected entirely."""
    return _load(spark, data_dir, "transactions", state_dir)


def load_members_csv(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the household member files. Unparseable ages become null."""
    return _load(spark, data_dir, "members", state_dir)


def load_cards_csv(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the card register files. Unparseable household sizes become null."""
    return _load(spark, data_dir, "cards", state_dir)


def store_typed_transactions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write the typed history with calendar columns, partitioned by month, and read it back."""
    return replace_typed_history(
        tables.read_transactions(spark, data_dir),
        state_dir or new_work_folder(spark, "typed"),
    )


def clean_transaction_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Repair malformed card numbers, quarantine invalid rows, and summarize all rows by card and status."""
    raw_df = tables.read_table(spark, data_dir, tables.TRANSACTIONS_TABLE)
    cards = tables.read_cards(spark, data_dir)
    validated_df = clean_history(
        raw_df, cards, state_dir or new_work_folder(spark, "cleaned")
    )
    return validated_df.groupBy(CARD, "status").agg(
        F.count("*").alias("num_lines"),
        F.count("delivered_card_no").alias("num_repaired"),
        sum_or_zero(to_number(F.col("qty"))).alias(KG),
    )


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, distinct cards and date range of the three inputs to check load completeness."""
    return profile_inputs(tables.read_inputs(spark, data_dir))


def card_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would make a forecast omit a card, double-count it or impute defaults."""
    return find_card_issues(tables.read_inputs(spark, data_dir))


def suspect_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier months with at least three times the card's median active-month quantity, to review before training."""
    return find_outlier_months(tables.read_transactions(spark, data_dir))


def append_transaction_batches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Idempotently append new batches to the stored history, then summarize it by batch and month."""
    return (
        sync_history(spark, data_dir, state_dir or new_work_folder(spark, "history"))
        .read()
        .groupBy(BATCH_DATE, truncate_to_month("allotment_date").alias(MONTH))
        .agg(
            F.count("*").alias("num_lines"),
            sum_or_zero(to_number(F.col("qty"))).alias(QUANTITY),
        )
    )


def merge_monthly_panel(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Persist the card panel built from the history, merge each new batch into it, and read it back."""
    panel = PanelTable(spark, state_dir or new_work_folder(spark, "panel"))
    panel.merge("opening", tables.read_transactions(spark, data_dir))
    for batch_date, batch_df in split_batches(
        tables.read_table(spark, data_dir, tables.NEW_TRANSACTIONS_TABLE)
    ):
        panel.merge(batch_date.isoformat(), typed_transactions(batch_df))
    return panel.read()


def latest_forecast_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all saved runs as CSV snapshots and read back the latest card-level one, as a report would."""
    predictions_dir = new_work_folder(spark, "predictions")
    runs_by_level = {
        level: tables.read_saved_forecasts(spark, data_dir, level)
        for level in tables.FORECAST_TABLES
    }
    export_runs(runs_by_level, predictions_dir)
    snapshot = find_latest_snapshot(spark, predictions_dir)
    return read_forecast(spark, snapshot.path).select(
        F.lit(snapshot.name).alias("snapshot_name"), "*"
    )
