"""Domain constants for the ration system: column names, code mappings and forecast levels."""

from collections.abc import Sequence

CARD = "card_no"
SHOP = "home_fps"
COMMODITY = "commodity_code"
CARD_TYPE = "card_type"
HOUSEHOLD_SIZE = "no_of_members"
MONTH = "allotment_yearmonth"
QUANTITY = "total_qty"
KG = "total_qty_kg"
PREDICTED = "predicted_qty_kg"
PREDICTION_MONTH = "prediction_month"

# Defaults for cards whose shop or card type is missing from the inputs.
UNKNOWN_SHOP = "UNKNOWN"
DEFAULT_CARD_TYPE = "PH"

# Official card types, with their numeric encodings for models and display names for reports.
CARD_TYPES = ("A", "PH", "S")
CARD_TYPE_CODES = {"A": 0, "PH": 1, "S": 2}
CARD_TYPE_NAMES = {
    "A": "Antyodaya (Poorest Households)",
    "PH": "Priority Household",
    "S": "State Priority",
}

# Display names for known commodity codes.
COMMODITY_NAMES = {41: "Rice", 43: "Wheat", 45: "Sugar/Other"}

# Calendar months of the two seasons that affect demand.
FESTIVAL_MONTHS = (10, 11)
MONSOON_MONTHS = (6, 7, 8)

# Months without a collection after which a card counts as dormant.
DORMANT_AFTER_MONTHS = 3

# Supported forecast levels and their key columns.
LEVELS = {
    "card": (CARD,),
    "fps": (SHOP,),
    "commodity": (COMMODITY,),
    "fps_commodity": (SHOP, COMMODITY),
    "card_commodity": (CARD, COMMODITY),
}


def get_level_keys(level: str | Sequence[str]) -> tuple[str, ...]:
    """Return the key columns for a named level. A sequence of transaction columns defines a custom level."""
    if not isinstance(level, str):
        return tuple(level)
    if level not in LEVELS:
        raise ValueError(f"Unknown level {level!r}; choose one of {', '.join(LEVELS)}")
    return LEVELS[level]
