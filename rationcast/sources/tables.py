"""Readers for a data folder, which holds each table as `<name>.parquet` (a single file or a folder of part files)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import LEVELS, PREDICTED, PREDICTION_MONTH
from rationcast.sources.schemas import (
    CARDS_LAYOUT,
    MEMBERS_LAYOUT,
    conform,
    typed_transactions,
)

TRANSACTIONS_TABLE = "ration_txns"
NEW_TRANSACTIONS_TABLE = "new_txns"
MEMBERS_TABLE = "ration_members"
CARDS_TABLE = "ration_cards"
CSV_FILES_TABLE = "csv_files"
QUARANTINE_TABLE = "quarantined_txns"
FORECAST_TABLES = {"card": "card_forecasts", "fps": "shop_forecasts"}


@dataclass(frozen=True)
class Inputs:
    """The typed inputs of a forecast. Members and cards are needed only for household features.

    For inputs loaded from CSV files, `refused` lists the rejected files.
    """

    transactions: DataFrame
    members: DataFrame | None = None
    cards: DataFrame | None = None
    refused: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, transactions: DataFrame, members: DataFrame, cards: DataFrame
    ) -> "Inputs":
        """Build inputs by conforming three DataFrames from any source to their schemas."""
        return cls(
            typed_transactions(transactions),
            conform(members, MEMBERS_LAYOUT),
            conform(cards, CARDS_LAYOUT),
        )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history, conform it to its schema and add the allotment month."""
    return typed_transactions(read_table(spark, data_dir, TRANSACTIONS_TABLE))


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the household members table and conform it to its schema."""
    return conform(read_table(spark, data_dir, MEMBERS_TABLE), MEMBERS_LAYOUT)


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card register and conform it to its schema."""
    return conform(read_table(spark, data_dir, CARDS_TABLE), CARDS_LAYOUT)


def read_inputs(spark: SparkSession, data_dir: str, households: bool = True) -> Inputs:
    """Read the transactions and, if `households` is true, the members and cards."""
    transactions = read_transactions(spark, data_dir)
    if not households:
        return Inputs(transactions)
    return Inputs(
        transactions, read_members(spark, data_dir), read_cards(spark, data_dir)
    )


def read_saved_forecasts(
    spark: SparkSession, data_dir: str, level: str = "card"
) -> DataFrame:
    """Read all saved forecasts for a level. Rows with the same `saved_at` belong to one run."""
    forecasts = read_table(spark, data_dir, FORECAST_TABLES[level])
    return forecasts.select(*LEVELS[level], PREDICTED, PREDICTION_MONTH, "saved_at")


def _latest_saved_at(runs: DataFrame) -> Column:
    return runs.select(F.max("saved_at")).scalar()


def _latest_run(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("saved_at") == _latest_saved_at(runs)).drop("saved_at")


def read_latest_forecast(
    spark: SparkSession, data_dir: str, level: str = "card"
) -> DataFrame:
    """Read the latest forecast run for a level."""
    return _latest_run(read_saved_forecasts(spark, data_dir, level))


def read_previous_forecast(
    spark: SparkSession, data_dir: str, level: str = "card"
) -> DataFrame:
    """Read the second most recent forecast run, or return an empty DataFrame if there is none."""
    runs = read_saved_forecasts(spark, data_dir, level)
    return _latest_run(runs.filter(F.col("saved_at") < _latest_saved_at(runs)))
