"""Parsing of dates, numbers, coordinates and postal codes from export text.

Every parser is guarded by a regular expression, so that malformed text gives null and
never raises under ANSI mode; ``try_cast`` alone would accept forms such as ``1d``. No
missing-value token looks like a date or a number, so the expression rules them out, too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelgrid.functions.text import null_tokens_to_null

# `\z` is the very end of the text; `$` would also match before a final line break.
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DMY_STRICT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{4}\z"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DECIMAL = r"^[+-]?[0-9]+([.,][0-9]+)?\z"
_FEW_DIGITS = r"^(?:[^0-9]*+[0-9]){1,7}+[^0-9]*+\z"


def parse_date_dmy(c: Column) -> Column:
    """Day/month/year with one- or two-digit day and month; anything else is null."""
    return F.when(c.rlike(_DMY), F.try_to_date(c, "d/M/yyyy"))


def parse_snapshot_date(c: Column) -> Column:
    """Snapshot dates: ``yyyy-mm-dd`` or ``dd/mm/yyyy``; anything else is null."""
    return F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(_DMY_STRICT), F.try_to_date(c, "dd/MM/yyyy")
    )


def parse_number(c: Column) -> Column:
    """Sign, digits and an optional point fraction as a double; anything else is null.

    A decimal comma, thousands separators, units and NaN all give null.
    """
    return F.when(c.rlike(_NUMBER), c.cast("double"))


def parse_decimal(c: Column) -> Column:
    """A number whose fraction follows a point or a comma."""
    return F.when(c.rlike(_DECIMAL), F.translate(c, ",", ".").cast("double"))


def parse_coordinate(c: Column) -> Column:
    """Decimal degrees written with a point or a comma; no range check."""
    return parse_decimal(c)


def parse_month(c: Column) -> Column:
    """The first day of a month written ``m/yyyy`` or ``yyyy-mm``; anything else is null."""
    raw = null_tokens_to_null(c)
    return F.when(raw.rlike(_MONTH_YEAR), F.try_to_date(F.concat(F.lit("1/"), raw), "d/M/yyyy")).when(
        raw.rlike(_YEAR_MONTH), F.try_to_date(F.concat(raw, F.lit("-01")), "yyyy-MM-dd")
    )


def clean_postal_code(c: Column) -> Column:
    """Digits only, left-padded to 8; null without digits; longer values are kept whole."""
    raw = null_tokens_to_null(c)
    digits = F.regexp_replace(raw, "[^0-9]", "")
    return F.when(raw.rlike(_FEW_DIGITS), F.lpad(digits, 8, "0")).when(raw.rlike("[0-9]"), digits)


def pad_postal_code(c: Column) -> Column:
    """Station register variant: left-pads text under 8 characters, keeps the rest."""
    raw = null_tokens_to_null(c)
    return F.when(F.length(raw) < 8, F.lpad(raw, 8, "0")).otherwise(raw)
