"""Text cleaning: null tokens, white-space trimming and accent folding.

All functions take and return a ``Column`` and compile to JVM expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the registry exports use for "no value" (the default missing-value
# markers of common CSV tooling). They are compared exactly, case and all.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode white space, as Python's str.strip() sees it: ASCII white space and the
# information separators, next line, no-break space, Ogham space, the U+2000-U+200A
# spaces, line and paragraph separators, narrow no-break, medium math and ideographic space.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
WHITESPACE = (
    ASCII_WHITESPACE + "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One-to-one transliteration of Latin letters to ASCII, in code-point order
# (Latin-1 Supplement, then Latin Extended-A). The two strings align character by
# character; letters that expand to two characters are handled by _MULTI below.
_FOLD_FROM = (
    " ªº"
    "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝ"
    "àáâãäåçèéêëìíîïðñòóôõöøùúûüýÿ"
    "ĀāĂăĄąĆćĈĉĊċČčĎďĐđĒēĔĕĖėĘęĚěĜĝĞğĠġĢģĤĥĦħĨĩĪīĬĭĮįİı"
    "ĴĵĶķĸĹĺĻļĽľĿŀŁłŃńŅņŇňŊŋŌōŎŏŐőŔŕŖŗŘřŚśŜŝŞşŠšŢţŤťŦŧ"
    "ŨũŪūŬŭŮůŰűŲųŴŵŶŷŸŹźŻżŽžſ"
)
_FOLD_TO = (
    " ao"
    "AAAAAACEEEEIIIIDNOOOOOOUUUUY"
    "aaaaaaceeeeiiiidnoooooouuuuyy"
    "AaAaAaCcCcCcCcDdDdEeEeEeEeEeGgGgGgGgHhHhIiIiIiIiIi"
    "JjKkqLlLlLlLlLlNnNnNnNnOoOoOoRrRrRrSsSsSsSsTtTtTt"
    "UuUuUuUuUuUuWwYyYZzZzZzs"
)

# Accented letters of Latin Extended-B and Latin Extended Additional: the letter without its marks.
_BEYOND = {
    chr(code): unicodedata.normalize("NFD", chr(code))[0]
    for code in (*range(0x0180, 0x0250), *range(0x1E00, 0x1F00))
    if unicodedata.normalize("NFD", chr(code))[0].isascii()
}
_FOLD_FROM += "".join(_BEYOND)
_FOLD_TO += "".join(_BEYOND.values())

# Letters and signs that transliterate to more than one ASCII character.
_MULTI = (
    ("Æ", "AE"),
    ("æ", "ae"),
    ("ß", "ss"),
    ("ẞ", "SS"),
    ("Þ", "TH"),
    ("þ", "th"),
    ("Ĳ", "IJ"),
    ("ĳ", "ij"),
    ("ŉ", "'n"),
    ("Œ", "OE"),
    ("œ", "oe"),
    ("°", "deg"),
)

assert len(_FOLD_FROM) == len(_FOLD_TO)


def null_tokens_to_null(c: Column) -> Column:
    """Null when the text is one of the missing-value tokens, else the text unchanged.

    ``isin`` over this many literals becomes a hash-set lookup with small generated
    code; a literal array would be scanned per row and bloat every projection using it.
    """
    return F.when(~c.isin(*NULL_TOKENS), c)


def trim_ws(c: Column) -> Column:
    """Removes leading and trailing Unicode white space (including no-break space)."""
    return F.btrim(c, F.lit(WHITESPACE))


def upper_trim(c: Column) -> Column:
    """Upper-cases and trims: the cleaning applied to state codes."""
    return trim_ws(F.upper(c))


def transliterate(c: Column) -> Column:
    """Maps accented Latin letters to ASCII and drops combining marks; other text passes.

    Most labels need only the one-to-one ``translate``. The other replacements are a loop: written out, they
    make the code of a projection of several labels too long for the JVM to compile, and all its columns slow.
    """
    mapped = F.translate(c, _FOLD_FROM, _FOLD_TO)
    pairs = F.array(*[F.struct(F.lit(src).alias("src"), F.lit(dst).alias("dst")) for src, dst in _MULTI])
    rest = F.aggregate(pairs, mapped, lambda text, pair: F.replace(text, pair.src, pair.dst))
    special = "".join(src for src, _ in _MULTI)
    return F.when(~c.rlike(rf"[{special}\p{{M}}]"), mapped).otherwise(F.regexp_replace(rest, r"\p{M}+", ""))


def fold_text(c: Column) -> Column:
    """Join-key form of a label: ASCII letters, upper case, outer white space trimmed.

    Inner spaces are kept as they are. Null stays null. A label with as many characters as bytes is ASCII
    already, as most are, and has only ASCII white space to trim.
    """
    is_ascii = F.length(c) == F.octet_length(c)
    return F.when(is_ascii, F.btrim(F.upper(c), F.lit(ASCII_WHITESPACE))).otherwise(trim_ws(F.upper(transliterate(c))))
