"""Builders for small test datasets. All cards, names and quantities are synthetic."""

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rationcast.functions.months import shift_month
from rationcast.sources.schemas import (
    CARDS_LAYOUT,
    MEMBERS_LAYOUT,
    conform,
    typed_transactions,
)

TEXT, TIME = pa.string(), pa.timestamp("us")
_LINE_SCHEMA = {
    "txn_no": TEXT,
    "card_no": TEXT,
    "member_id": TEXT,
    "membername_eng": TEXT,
    "txn_ts": TIME,
    "home_fps": TEXT,
    "card_category": TEXT,
    "allotment_date": pa.date32(),
    "commodity_code": pa.int32(),
    "qty": TEXT,
}
_RUN_SCHEMA = {
    "predicted_qty_kg": pa.float64(),
    "prediction_month": TEXT,
    "saved_at": TIME,
}
SCHEMAS = {
    "ration_txns": _LINE_SCHEMA,
    "new_txns": _LINE_SCHEMA | {"batch_date": pa.date32()},
    "ration_members": {
        field.name: pa.int32() if field.name == "slno" else TEXT
        for field in MEMBERS_LAYOUT
    },
    "ration_cards": {field.name: TEXT for field in CARDS_LAYOUT},
    "card_forecasts": {"card_no": TEXT} | _RUN_SCHEMA,
    "shop_forecasts": {"home_fps": TEXT} | _RUN_SCHEMA,
    "csv_files": {"file_id": pa.int64(), "kind": TEXT, "content": TEXT},
}


def month(number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2025."""
    return shift_month(date(2025, 1, 1), number - 1)


def line(card, when, qty, shop="S1", commodity=41, txn="T1", **other) -> dict:
    """Build a raw transaction line. `when` is a month number, a date or None."""
    return {
        "txn_no": txn,
        "card_no": card,
        "home_fps": shop,
        "allotment_date": month(when) if isinstance(when, int) else when,
        "commodity_code": commodity,
        "qty": None if qty is None else str(qty),
        **other,
    }


def monthly_lines(card, quantities: Iterable, **other) -> list[dict]:
    """Build one transaction line per month, starting at month 1. A None quantity skips that month."""
    return [
        line(card, n, qty, **other)
        for n, qty in enumerate(quantities, start=1)
        if qty is not None
    ]


def member(card, age, gender="Female", member_id="M1") -> dict:
    return {
        "card_no": card,
        "age": None if age is None else str(age),
        "gender": gender,
        "member_id": member_id,
    }


def registered(card, card_type="PH", size=2) -> dict:
    return {
        "card_no": card,
        "card_type": card_type,
        "no_of_members": None if size is None else str(size),
    }


def saved_forecast_row(
    key, kg, target_month="2025-10", at=datetime(2025, 9, 28, 10, 0, 0)
) -> dict:
    """Build a saved forecast row that is valid for both the card and shop tables."""
    return {
        "card_no": key,
        "home_fps": key,
        "predicted_qty_kg": kg,
        "prediction_month": target_month,
        "saved_at": at,
    }


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def build_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the raw storage schema of the named table."""
    types = {
        TEXT: "string",
        TIME: "timestamp_ntz",
        pa.date32(): "date",
        pa.int32(): "int",
        pa.int64(): "long",
    }
    schema = ", ".join(
        f"{column} {types.get(dtype, 'double')}"
        for column, dtype in SCHEMAS[table_name].items()
    )
    # Pass timestamps as strings, or Spark would shift them by the session time zone.
    arrow_schema = pa.schema(
        {
            column: TEXT if dtype == TIME else dtype
            for column, dtype in SCHEMAS[table_name].items()
        }
    )
    df = spark.createDataFrame(build_arrow_table(table_name, rows).cast(arrow_schema))
    return df.selectExpr(
        *(f"CAST({column.replace(' ', ' AS ')})" for column in schema.split(", "))
    )


def lines(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return typed_transactions(build_raw_df(spark, "ration_txns", rows))


def members(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return conform(build_raw_df(spark, "ration_members", rows), MEMBERS_LAYOUT)


def cards(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return conform(build_raw_df(spark, "ration_cards", rows), CARDS_LAYOUT)


def forecast(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return build_raw_df(spark, "card_forecasts", rows).drop("saved_at")


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily set session config values, resetting them to their defaults on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def edge_case_tables() -> dict[str, list[dict]]:
    """Build a 14-month dataset in which nearly every row is an edge case."""
    noon = datetime(2025, 3, 5, 12)
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    history = [
        *monthly_lines(
            "001",
            [35, 20, 30, None, None, None, None, 25, 28, 0, -4, 10, None, 12],
            card_category="A",
        ),
        *monthly_lines(
            "1",
            [5, None, None, None, 5],
            shop="UNKNOWN",
            commodity=43,
            txn="T2",
            txn_ts=noon,
        ),
        *monthly_lines(
            " 1",
            ["NaN", "", "5 kg", "१०", "1e999", " +2.5e0 "],
            shop=None,
            commodity=-7,
            card_category="ph",
        ),
        *monthly_lines("", [1, 2, 3], shop="", commodity=64, txn=""),
        *monthly_lines("cancelled", [5, 5], shop="TOTAL", txn=None),
        line("cancelled", 2, -5, shop="TOTAL", commodity=None),
        line("001", date(2025, 3, 31), 2, shop="S2", commodity=63, txn_ts=dst_gap_ts),
        line("001", date(2025, 3, 31), 2, shop="S10", commodity=0, txn_ts=dst_gap_ts),
        line("001", date(2025, 3, 31), 2, shop="S9", commodity=1041),
        line("001", date(2025, 3, 31), 2, shop="S9", commodity=1041, txn="T3"),
        line("001", 14, 1, shop=None),
        line("001", 14, 1, shop=None),
        line("undated", None, 9, shop="S3"),
        line(None, 0, 7, shop="S4"),
        line(None, None, None, shop=None, commodity=None, txn=None),
    ]
    first_batch = {"batch_date": date(2026, 3, 8)}
    second_batch = {"batch_date": date(2026, 4, 9)}
    previous_run_ts = datetime(2025, 3, 9, 2, 30, 0)
    return {
        "ration_txns": history,
        "new_txns": [
            history[0] | first_batch,
            history[-1] | first_batch,
            line("001", 1, "35.00", commodity=1041, **first_batch),
            line("fresh", 16, 4, shop="S5", **first_batch),
            line("fresh", 16, 4, shop="S5", **second_batch),
            line("fresh", 16, 1, shop="S5", commodity=45, **second_batch),
            line("fresh undated", None, 1, **second_batch),
            line(None, -2, 1, commodity=None, **second_batch),
        ],
        "ration_members": [
            *(
                member("001", *person)
                for person in [
                    (17.5, "Female"),
                    (18, "Male"),
                    (60, "female"),
                    (61, None),
                ]
            ),
            member("1", "NaN"),
            member(" 1", 30, member_id=None),
            member("", 999),
            member(None, 5),
            member("nobody", -1),
        ],
        "ration_cards": [
            registered("001", "A", 4),
            registered("001", "A", "4.0"),
            registered("001", "S", "four"),
            registered("1", None, 2),
            registered("1", "PH", 2),
            registered("", "A ", 1),
            registered("cancelled", "X"),
            registered(None, "A"),
            *(
                registered(f"new {n}", *row)
                for n, row in enumerate([("A", 4), ("A", 9), ("TMP", 1), (None, 2)])
            ),
            registered("new 0", "A", 4),
        ],
        "card_forecasts": [
            *(
                saved_forecast_row(card, 10.0)
                for card in [
                    "001",
                    "001",
                    "1",
                    " 1",
                    "",
                    None,
                    None,
                    "cancelled",
                    "stranger",
                ]
            ),
            saved_forecast_row("undated", 0.0, "2025-11"),
            saved_forecast_row("001", 30.0, "2025-03", previous_run_ts),
            saved_forecast_row("001", 30.0, "2031-01", previous_run_ts),
        ],
        "shop_forecasts": [
            saved_forecast_row("S1", 20.0, "2025-02"),
            saved_forecast_row("UNKNOWN", 1.0, "2025-06"),
            saved_forecast_row("closed", 3.0),
            saved_forecast_row("S1", 99.0, at=previous_run_ts),
        ],
    }
