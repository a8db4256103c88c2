"""Schemas of the three input tables, and helpers that conform DataFrames to them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import MONTH
from rationcast.errors import SchemaMismatchError
from rationcast.functions.months import truncate_to_month
from rationcast.functions.numbers import finite_or_null, to_number, whole


class Field(NamedTuple):
    """An input column's canonical name, CSV header and target data type."""

    name: str
    header: str
    dtype: str
    required: bool = True


# The columns of each input table, in their usual order. IDs are strings to preserve leading zeros.
TRANSACTIONS_LAYOUT = (
    Field("txn_no", "TXN_NO", "string"),
    Field("card_no", "card_no", "string"),
    Field("member_id", "MEMBER_ID", "string", required=False),
    Field("membername_eng", "MEMBERNAME_ENG", "string", required=False),
    Field("txn_ts", "TXNDATETIME2", "timestamp_ntz"),
    Field("home_fps", "home_fps", "string"),
    Field("card_category", "card_category", "string"),
    Field("allotment_date", "ALLOTMENT_MONTH", "date"),
    Field("commodity_code", "COMMODITY_CODE", "int"),
    Field("qty", "qty", "double"),
)
MEMBERS_LAYOUT = (
    Field("card_no", "card_no", "string"),
    Field("membername_eng", "MEMBERNAME_ENG", "string", required=False),
    Field("slno", "slno", "int", required=False),
    Field("age", "age", "double"),
    Field("gender", "gender", "string"),
    Field("relation", "relation", "string", required=False),
    Field("member_id", "member_id", "string"),
)
CARDS_LAYOUT = (
    Field("card_no", "card_no", "string"),
    Field("family_head_eng", "FAMILY_HEAD_ENG", "string", required=False),
    Field("name", "name", "string", required=False),
    Field("card_type", "CARD_TYPE", "string"),
    Field("no_of_members", "NO_OF_MEMBERS", "double"),
)
LAYOUTS = {
    "transactions": TRANSACTIONS_LAYOUT,
    "members": MEMBERS_LAYOUT,
    "cards": CARDS_LAYOUT,
}

# Schema of the raw transaction lines sent by shops, where the quantity is still a string.
DELIVERED_LINES_SCHEMA = ", ".join(
    f"{f.name} {'string' if f.name == 'qty' else f.dtype}" for f in TRANSACTIONS_LAYOUT
)
BATCH_DATE = "batch_date"
DELIVERED_BATCHES_SCHEMA = f"{DELIVERED_LINES_SCHEMA}, {BATCH_DATE} date"


def coerce(column: Column, source_type: str, target_type: str) -> Column:
    """Cast a column to the target type. Invalid numbers become null."""
    if target_type == "double":
        return (
            to_number(column)
            if source_type == "string"
            else finite_or_null(column.cast("double"))
        )
    if source_type == target_type:
        return column
    return (
        whole(coerce(column, source_type, "double"))
        if target_type == "int"
        else column.cast(target_type)
    )


def conform(df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Select and cast the columns in `layout`, resolving them by name or CSV header, never by position."""
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    columns = []
    for field in layout:
        if source := source_columns.get(field.name) or source_columns.get(
            field.header.lower()
        ):
            name, dtype = source
            columns.append(coerce(F.col(name), dtype, field.dtype))
        elif field.required:
            raise SchemaMismatchError(
                f"Required column {field.name} is not among {df.columns}"
            )
        else:
            columns.append(F.lit(None).cast(field.dtype))
    return df.select(columns).toDF(*(field.name for field in layout))


def typed_transactions(df: DataFrame) -> DataFrame:
    """Conform transaction lines to their schema and add the allotment month, as all operators expect."""
    return conform(df, TRANSACTIONS_LAYOUT).withColumn(
        MONTH, truncate_to_month("allotment_date")
    )
