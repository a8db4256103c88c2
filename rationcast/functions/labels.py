"""Map codes to model encodings and display names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD_TYPE_CODES,
    CARD_TYPE_NAMES,
    COMMODITY_NAMES,
    DEFAULT_CARD_TYPE,
)


def _map_codes(code: Column, mapping: Mapping, fallback: Column) -> Column:
    return F.coalesce(
        *(F.when(code == key, value) for key, value in mapping.items()), fallback
    )


def encode_card_type(card_type: Column) -> Column:
    """Encode a card type as an integer. Null and unknown types use the default type's encoding."""
    return _map_codes(
        card_type, CARD_TYPE_CODES, F.lit(CARD_TYPE_CODES[DEFAULT_CARD_TYPE])
    )


def card_type_name(card_type: Column) -> Column:
    """Return a card type's display name, falling back to the code for unknown types."""
    return _map_codes(card_type, CARD_TYPE_NAMES, card_type)


def commodity_name(code: Column) -> Column:
    """Return a commodity's display name, or the code as a string if it is unknown."""
    return _map_codes(code, COMMODITY_NAMES, code.cast("string"))
