"""Company tax ids (CNPJ): cleaning, check-digit validation, display form and outcome.

A clean tax id is 14 ASCII digits. The last two are mod-11 check digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelgrid.functions.text import null_tokens_to_null

# Mod-11 weights of the first and second check digit, applied to the first 12 and
# the first 13 digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

# Text with 1 to 14 digits that are not all zeros, nor 14 times the same. Tested on the text as it is, so that
# the digits are taken out once and not for each test.
_FITS = (
    r"^(?=[^1-9]*+[1-9])(?![^0-9]*+([0-9])(?:[^0-9]*+\1){13})"
    r"(?:[^0-9]*+[0-9]){1,14}+[^0-9]*+\z"
)


def _digits(raw: Column) -> Column:
    return F.regexp_replace(raw, "[^0-9]", "")


def _scientific(raw: Column) -> Column:
    """True for text like 4.354429e+13, whose lost digits cannot be recovered."""
    return raw.rlike("^(?=.*[eE])(?=.*[0-9])")


def clean_tax_id(c: Column, compat: bool = False) -> Column:
    """Digits only, left-padded with zeros to 14; null if the value cannot be a tax id.

    Null for missing values and null tokens, values without digits, more than 14 digits,
    14 equal digits after padding, and scientific notation. With ``compat=True`` a value
    in scientific notation is stripped and padded like any other text instead.
    """
    raw = null_tokens_to_null(c)
    fits = raw.rlike(_FITS)
    if not compat:
        fits = fits & ~_scientific(raw)
    return F.when(fits, F.lpad(_digits(raw), 14, "0"))


def _check_digit(number: Column, weights: tuple[int, ...]) -> Column:
    """The check digit after the first digits of a tax id, one digit for each weight, given as a number."""
    total = reduce(
        lambda acc, iw: acc + (number / 10 ** (13 - iw[0])).cast("long") % 10 * iw[1],
        enumerate(weights),
        F.lit(0),
    )
    return (11 - total % 11) % 11 % 10  # 0 for a remainder of 0 or 1


def _check_digits_hold(number: Column) -> Column:
    return (_check_digit(number, FIRST_CHECK_WEIGHTS) * 10 + _check_digit(number, SECOND_CHECK_WEIGHTS)) == number % 100


def tax_id_check_digits_ok(d: Column) -> Column:
    """True when both check digits of a 14-digit tax id hold; null for other input."""
    return F.when(d.rlike(r"^[0-9]{14}\z"), _check_digits_hold(d.try_cast("long")))


def format_tax_id(d: Column) -> Column:
    """XX.XXX.XXX/XXXX-XX for 14-character values; any other value passes through."""
    return F.when(
        F.length(d) == 14,
        F.concat(
            F.substring(d, 1, 2),
            F.lit("."),
            F.substring(d, 3, 3),
            F.lit("."),
            F.substring(d, 6, 3),
            F.lit("/"),
            F.substring(d, 9, 4),
            F.lit("-"),
            F.substring(d, 13, 2),
        ),
    ).otherwise(d)


# Outcomes of a raw tax id, in the order they are tested.
TAX_ID_OUTCOMES = (
    "missing",
    "scientific",
    "no_digits",
    "too_long",
    "one_digit",
    "bad_check",
    "valid",
)


def tax_id_digits(c: Column) -> Column:
    """The digits of a raw tax id; null for missing values and null tokens."""
    return _digits(null_tokens_to_null(c))


def tax_id_number(digits: Column) -> Column:
    """The digits of a tax id as a number; null where they are none or too many."""
    return F.when(F.length(digits) <= 14, digits.try_cast("long"))


def tax_id_outcome(c: Column, digits: Column | None = None, number: Column | None = None) -> Column:
    """The first outcome of ``TAX_ID_OUTCOMES`` that applies to a raw tax id.

    ``digits`` and ``number`` are columns that already hold its ``tax_id_digits`` and ``tax_id_number``.
    Over large tables they should be given: the outcome refers to them once for each digit that it weighs.
    """
    digits = tax_id_digits(c) if digits is None else digits
    number = tax_id_number(digits) if number is None else number
    return (
        F.when(digits.isNull(), F.lit("missing"))
        .when(_scientific(c), F.lit("scientific"))
        .when(digits == "", F.lit("no_digits"))
        .when(F.length(digits) > 14, F.lit("too_long"))
        .when(number % 11111111111111 == 0, F.lit("one_digit"))
        .when(~_check_digits_hold(number), F.lit("bad_check"))
        .otherwise(F.lit("valid"))
    )


def company_root(tax_id: str) -> Column:
    """The first 8 digits of a clean tax id, which all establishments of a company share."""
    return F.substring(tax_id, 1, 8)
