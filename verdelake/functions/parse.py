"""Strict parsers for the text fields of the extracts.

Each parser returns a struct-free pair of expressions through small helpers so
that callers can both keep the parsed value and tell "absent" (null text) from
"present but unparseable".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdelake.schema import MONEY

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_MONEY_TEXT = r"^[+-]?[0-9]{1,16}(\.[0-9]{1,2})?$"
_WHOLE = r"^[+-]?[0-9]+$"
_VISIT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """Money from already trimmed text: commas become points, ties round to even.

    The text must then be a plain decimal (optional sign, digits, optional point
    and digits). Rounding is exact: only the first three fraction digits and
    whether any later digit is non-zero decide the cent, so the value is cut to
    four fraction digits that round the same way before the half-even rounding.
    Returns null for null text and for text that does not parse.
    """
    s = F.translate(_col(text), ",", ".")
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    frac = F.regexp_extract(s, r"\.([0-9]+)$", 1)
    tail = F.when(F.substring(frac, 4, 1 << 30).rlike("[1-9]"), F.lit("1")).otherwise(F.lit(""))
    exact = F.concat(whole, F.lit("."), F.rpad(F.substring(frac, 1, 3), 3, "0"), tail)
    rounded = F.bround(exact.try_cast("decimal(38,4)"), 2).try_cast(MONEY)
    # Fast path: at most two fraction digits need no rounding, which is the
    # common case; only longer fractions take the exact rounding path.
    return F.when(s.rlike(_MONEY_TEXT), s.try_cast(MONEY)).when(s.rlike(_DECIMAL), rounded)


def parse_whole_number(text: Column | str) -> Column:
    """Integer from already trimmed text made of digits with an optional sign."""
    t = _col(text)
    return F.when(t.rlike(_WHOLE), t.try_cast("int"))


def parse_visit_time(text: Column | str) -> Column:
    """Local date-time without zone from yyyy-MM-dd HH:mm[:ss], with a space or T.

    Impossible dates and times give null; a time inside a daylight-saving gap is
    kept as written, since the value carries no zone.
    """
    t = _col(text)
    return F.when(t.rlike(_VISIT_TIME), t.try_cast("timestamp_ntz"))


def parse_day(text: Column | str) -> Column:
    """Calendar day from already trimmed yyyy-MM-dd text; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(_DAY), t.try_cast("date"))


def unparseable(text: Column | str, parsed: Column) -> Column:
    """True when the text is present but its parsed value is null."""
    return _col(text).isNotNull() & parsed.isNull()
