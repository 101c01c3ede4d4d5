"""Edge vectors of the column cleaning and formatting functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelgrid.functions import (
    capacity_thousands_label,
    clean_postal_code,
    clean_tax_id,
    dotted_thousands,
    fold_text,
    format_tax_id,
    pad_postal_code,
    parse_coordinate,
    parse_date_dmy,
    parse_number,
    parse_snapshot_date,
    tax_id_check_digits_ok,
    tax_id_outcome,
    trim_ws,
    upper_trim,
)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_tax_id(spark):
    vals = ["11.222.333/0001-81", "191", "111", None, "abc", "0", "11111111111111",
            "123456789012345", "4.354429e+13", " 94479926000155 ", "NA", "-1.#IND", "sem cnpj"]
    assert one(spark, clean_tax_id, vals) == [
        "11222333000181", "00000000000191", "00000000000111", None, None, None, None,
        None, None, "94479926000155", None, None, None,
    ]


def test_clean_tax_id_compat_keeps_scientific(spark):
    assert one(spark, lambda c: clean_tax_id(c, compat=True), ["4.354429e+13"]) == ["00000435442913"]


def test_check_digits(spark):
    vals = ["11222333000181", "00000000000191", "11222333000180", "00000435442913", None]
    assert one(spark, tax_id_check_digits_ok, vals) == [True, True, False, False, None]


def test_format_tax_id(spark):
    assert one(spark, format_tax_id, ["11222333000181", "123", None]) == ["11.222.333/0001-81", "123", None]


def test_tax_id_outcome(spark):
    vals = [None, "NULL", "4.3e+13", "abc", "123456789012345", "0", "11222333000180", "11.222.333/0001-81"]
    assert one(spark, tax_id_outcome, vals) == [
        "missing", "missing", "scientific", "no_digits", "too_long", "one_digit", "bad_check", "valid",
    ]


def test_fold_text(spark):
    vals = [" São João ", "Nº 1", "a  b", None, " Ceará ", "straße", "Café", "ÓLEO DIESEL"]
    assert one(spark, fold_text, vals) == ["SAO JOAO", "NO 1", "A  B", None, "CEARA", "STRASSE", "CAFE", "OLEO DIESEL"]


def test_trim_and_upper_trim(spark):
    assert one(spark, trim_ws, ["  x \t", " ", None]) == ["x", "", None]
    assert one(spark, upper_trim, [" sp ", "XX", " "]) == ["SP", "XX", ""]


def test_postal_codes(spark):
    assert one(spark, clean_postal_code, ["01310-100", "1310100", "s/n", "123456789", None]) == [
        "01310100", "01310100", None, "123456789", None,
    ]
    assert one(spark, pad_postal_code, ["1310100", "01310-100", "s/n", "NA"]) == [
        "01310100", "01310-100", "00000s/n", None,
    ]


def test_dates(spark):
    vals = ["01/02/2020", "1/2/2020", "31/02/2020", "2020-02-01", "28/12/2020 00:00:00", "NA", None]
    want = [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None, None, None, None, None]
    assert one(spark, parse_date_dmy, vals) == want
    snap = ["2024-09-01", "01/09/2024", "1/9/2024", "00/00/0000", "n/a"]
    assert one(spark, parse_snapshot_date, snap) == [dt.date(2024, 9, 1), dt.date(2024, 9, 1), None, None, None]


def test_numbers_and_coordinates(spark):
    assert one(spark, parse_number, ["15.5", "15,5", "1d", "NaN", "-", "+3", "15 m3", "28."]) == [
        15.5, None, None, None, None, 3.0, None, None,
    ]
    assert one(spark, parse_coordinate, ["-23,55", "1.234,5", "999", "0", None]) == [-23.55, None, 999.0, 0.0, None]


def test_report_labels(spark):
    assert one(spark, dotted_thousands, [1234567, 12, 0], "long") == ["1.234.567", "12", "0"]
    assert one(spark, capacity_thousands_label, [12340.0, 7000.0, 1234500.0, 12350.0], "double") == [
        "12.3 mil m³", "7.0 mil m³", "1234.5 mil m³", f"{12350.0 / 1000:.1f} mil m³",
    ]


def _python_fold(s):
    """Plain Python version of fold_text over the library's own mapping tables."""
    import unicodedata

    from fuelgrid.functions import text

    if s is None:
        return None
    s = s.translate(str.maketrans(text._FOLD_FROM, text._FOLD_TO))
    for src, dst in text._MULTI:
        s = s.replace(src, dst)
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    return s.upper().strip()


def test_fold_text_fast_and_slow_paths_agree_with_python(spark):
    vals = [
        "posto central", "ASCII ONLY 123", "", "   ", None,
        "Æther cœur", "Ĳssel ŉ", "25°C", "ética", "À́B",
        "λ grego", "北京", "São Paulo ß", " Café　", "plain space",
    ]
    assert one(spark, fold_text, vals) == [_python_fold(v) for v in vals]


def test_fold_text_covers_all_accented_latin_letters(spark):
    assert one(spark, fold_text, ["ẽ Ự ḍ ǎ", "GROẞE", "ậé"]) == ["E U D A", "GROSSE", "AE"]


def test_a_final_line_break_is_no_number_or_date(spark):
    assert one(spark, parse_number, ["12.5\n", "12.5"]) == [None, 12.5]
    assert one(spark, parse_coordinate, ["-23,5\n", "-23,5"]) == [None, -23.5]
    assert one(spark, parse_date_dmy, ["1/2/2020\n"]) == [None]
