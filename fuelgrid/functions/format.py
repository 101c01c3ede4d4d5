"""Display labels for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dotted_thousands(n: Column) -> Column:
    """Whole number with '.' between groups of three digits: 1234567 -> 1.234.567."""
    return F.translate(F.format_number(n, 0), ",", ".")


def one_decimal(x: Column) -> Column:
    """Rounded to one decimal, halves to even, without grouping: 1234.5, 7.0."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def capacity_thousands_label(m3: Column) -> Column:
    """Capacity in thousands of cubic metres: 12340 -> '12.3 mil m³'."""
    return F.concat(one_decimal(m3 / F.lit(1000.0)), F.lit(" mil m³"))
