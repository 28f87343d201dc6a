"""Column expressions shared by the operators: trimming, parsing, keyed randomness, rounding."""

from verdelake.functions.keyed import keyed_uniform, keyed_unit
from verdelake.functions.parse import (
    parse_amount,
    parse_day,
    parse_visit_time,
    parse_whole_number,
)
from verdelake.functions.text import WHITESPACE, trim_ws

__all__ = [
    "WHITESPACE",
    "keyed_uniform",
    "keyed_unit",
    "parse_amount",
    "parse_day",
    "parse_visit_time",
    "parse_whole_number",
    "trim_ws",
]
