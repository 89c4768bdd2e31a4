"""Column expressions shared by all operators (no Python UDFs)."""

from fareline.functions.fares import (comfort_multiplier, money_sum,
                                      round_cents, travel_cost)
from fareline.functions.timefmt import (archive_object_name, iso_utc_text,
                                        parse_utc_text)

__all__ = [
    "archive_object_name", "comfort_multiplier",
    "iso_utc_text", "money_sum",
    "parse_utc_text", "round_cents", "travel_cost",
]
