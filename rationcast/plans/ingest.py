"""Ingest raw data into typed tables."""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import MONTH
from rationcast.operators.audit import profile_inputs
from rationcast.operators.cleaning import CLEAN, repair_card_numbers, with_line_status
from rationcast.operators.features import with_date_parts
from rationcast.plans.concurrency import run_concurrently
from rationcast.sources import files
from rationcast.sources.commits import Commit, CommitLog
from rationcast.sources.deliveries import (
    ACCEPTED,
    FILE_STATE_COLUMNS,
    validate_files,
    lines_of_folder,
    lines_from_table,
    list_csv_files,
    reading_small_files,
    typed_records,
)
from rationcast.sources.history import TransactionHistory
from rationcast.sources.schemas import LAYOUTS
from rationcast.sources.tables import (
    NEW_TRANSACTIONS_TABLE,
    QUARANTINE_TABLE,
    TRANSACTIONS_TABLE,
    Inputs,
    read_inputs,
    read_table,
    table_path,
)
from rationcast.sources.versions import replace_table
from rationcast.sources.workspace import scratch_table, new_work_folder

logger = logging.getLogger(__name__)

# Composite key identifying one load of one file.
_LOAD_KEYS = ["file_id", "load"]

# Number of salt buckets per month, so that even a single-month input is written in parallel.
_MONTH_SLICES = 16


class DeliveryStore:
    """Typed tables loaded from CSV deliveries, plus the validation result of every file received.

    Files in a folder are identified by path. A file is reloaded when its size or modification time changes, and its
    new rows (none if it is now rejected) replace the old ones. Files in a table are identified by id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether anything has been loaded into this store."""
        return self._log.has_table("files")

    def load_table(self, deliveries_df: DataFrame, kind: str | None = None) -> None:
        """Load new files from a table of `file_id`, `kind` and `content`, optionally filtered by kind."""
        lines = lines_from_table(
            deliveries_df
            if kind is None
            else deliveries_df.filter(F.col("kind") == kind)
        )
        kinds = list(LAYOUTS) if kind is None else [kind]
        if self.exists():
            lines = lines.join(self.verdicts(), "file_id", "left_anti")
        if self._has_work(lines, kinds):
            with self._log.commit("load") as commit:
                self._load(commit, lines, kinds)

    def load_folder(self, folder: str) -> None:
        """Load new and modified `.csv` files under a folder, inferring each file's kind from its header."""
        files_df = list_csv_files(self._log.spark, folder)
        if has_file_states := self._log.has_table("states"):
            files_df = files_df.join(
                self._current("states"), FILE_STATE_COLUMNS, "left_anti"
            )
        with reading_small_files(self._log.spark), scratch_table(
            files_df
        ) as pending_df:
            if not self._has_work(pending_df, LAYOUTS):
                return
            with lines_of_folder(folder, pending_df) as lines, self._log.commit(
                "load"
            ) as commit:
                commit.write("states", pending_df.select(FILE_STATE_COLUMNS))
                if has_file_states:
                    commit.write(
                        "outdated",
                        self._current("states")
                        .join(pending_df, "file_id", "left_semi")
                        .select(_LOAD_KEYS),
                    )
                self._load(commit, lines, LAYOUTS)

    def verdicts(self) -> DataFrame:
        """Return one row per file received, with its validation `status`."""
        return self._current("files").drop("load")

    def refused(self) -> DataFrame:
        """Return the rejected files, with the reason in `status`."""
        return self.verdicts().filter(F.col("status") != ACCEPTED)

    def records(self, kind: str) -> DataFrame:
        """Return the typed rows of one kind, each with its `file_id` and `record_no`."""
        return self._current(kind).drop("load")

    def inputs(self) -> Inputs:
        """Return the loaded tables as forecast inputs, logging their row counts, card counts and date range."""
        inputs = Inputs.from_tables(
            self.records("transactions"), self.records("members"), self.records("cards")
        )
        for profile in profile_inputs(inputs).collect():
            logger.info("Loaded %s", profile.asDict())
        return replace(
            inputs, refused=self.refused().select("file_id", "kind", "status")
        )

    def _current(self, table: str) -> DataFrame:
        """Return a table's rows with the `load` that wrote them, excluding rows superseded by a reload."""
        df = self._log.appended(table, with_commit=True).withColumnRenamed(
            "commit", "load"
        )
        if self._log.has_table("outdated"):
            df = df.join(self._log.appended("outdated"), _LOAD_KEYS, "left_anti")
        return df

    def _has_work(self, pending_df: DataFrame, kinds: Iterable[str]) -> bool:
        if all(map(self._log.has_table, kinds)) and pending_df.isEmpty():
            logger.info("No new or changed files to load")
            return False
        return True

    def _load(self, commit: Commit, lines: DataFrame, kinds: Iterable[str]) -> None:
        """Write validation results and rows in one commit, so that a retry neither duplicates nor skips a file."""
        rejected_files = commit.write("files", validate_files(lines)).filter(
            F.col("status") != ACCEPTED
        )
        accepted_lines = lines.join(rejected_files, "file_id", "left_anti")
        run_concurrently(
            self._log.spark,
            lambda kind: commit.write(kind, typed_records(accepted_lines, kind)),
            kinds,
        )
        n_rejected = 0
        for n_rejected, row in enumerate(rejected_files.toLocalIterator(), start=1):
            logger.warning("Refused file %s: %s", row.file_id, row.status)
        logger.info(
            "%d files were refused; every verdict is stored under %s",
            n_rejected,
            self._log.path,
        )


def has_parquet_inputs(spark: SparkSession, data_dir: str) -> bool:
    """Return whether a folder contains its inputs as Parquet tables."""
    return files.exists(spark, table_path(data_dir, TRANSACTIONS_TABLE))


def open_data_folder(
    spark: SparkSession, data_dir: str, households: bool = True
) -> Inputs:
    """Read the inputs from a folder containing Parquet tables, a `DeliveryStore`, or raw CSV files to ingest."""
    if has_parquet_inputs(spark, data_dir):
        return read_inputs(spark, data_dir, households)
    store = DeliveryStore(spark, data_dir)
    if not store.exists():
        store = DeliveryStore(spark, new_work_folder(spark, "loaded"))
        store.load_folder(data_dir)
    return store.inputs()


def sync_history(
    spark: SparkSession, data_dir: str, history_dir: str
) -> TransactionHistory:
    """Load a data folder's initial transactions and delivered batches into the history, skipping those already there."""
    history = TransactionHistory(spark, history_dir)
    history.open_with(read_table(spark, data_dir, TRANSACTIONS_TABLE))
    history.append_deliveries(read_table(spark, data_dir, NEW_TRANSACTIONS_TABLE))
    return history


def replace_typed_history(lines: DataFrame, path: str) -> DataFrame:
    """Write typed lines with their date parts, partitioned by month, replacing any previous version.

    Each write task sorts its lines by month. Rebalancing sizes the tasks by the data being written rather than by
    the much smaller source files, and limits the number of months each task writes.
    """
    salted_df = with_date_parts(lines).withColumn(
        "_slice", F.pmod(F.xxhash64("txn_no", "txn_ts"), F.lit(_MONTH_SLICES))
    )
    return replace_table(
        salted_df.hint("rebalance", MONTH, "_slice").drop("_slice"), path, MONTH
    )


def clean_history(raw_lines: DataFrame, cards: DataFrame, output_dir: str) -> DataFrame:
    """Repair card numbers and write the lines to `output_dir`, replacing any previous version.

    Valid lines go to the `ration_txns` table, which the forecast jobs can read, and the rest go to
    `quarantined_txns`. Returns the union of both tables as written.
    """
    lines = with_line_status(repair_card_numbers(raw_lines, cards))
    is_clean = F.col("status") == CLEAN
    quarantined_df = replace_table(
        lines.filter(~is_clean), table_path(output_dir, QUARANTINE_TABLE)
    )
    return replace_table(
        lines.filter(is_clean), table_path(output_dir, TRANSACTIONS_TABLE)
    ).unionByName(quarantined_df)
