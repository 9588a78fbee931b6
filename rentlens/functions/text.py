"""Column expressions for cleaning extracted text: all built-in, JVM-side.

Each helper takes and returns a :class:`Column`, so chains compose inside one
``select`` and stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character sets stripped from both ends of extracted values (sets, not suffixes).
SEPARATORS = ", "
CURRENCY = "CHF .—–"      # 'C', 'H', 'F', space, '.', em dash, en dash
ROOMS = " Zimer"                    # the letters of 'Zimmer' and a space
AREA = " m²"                   # space, 'm', superscript two
THOUSANDS_MARK = "’"           # right single quotation mark used as 1’850

# White space as Python's str.strip() sees it: ASCII controls 9-13 and 28-31
# plus the Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}"
                    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
INTEGER_TEXT = r"\A" + WHITESPACE_CLASS + r"*([+-]?[0-9]+)" + WHITESPACE_CLASS + r"*\z"
FOUR_DIGITS = r"\A\p{Nd}{4}\z"
# day.month.year: one- or two-digit day (a one-digit day may carry one
# leading space), one- or two-digit month, four-digit year.
DMY_DATE = r"\A( [0-9]|[0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"

MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
          "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pick_element(arr: Column | str, i: int) -> Column:
    """Element ``i`` (0-based) of an array, '' when the array is shorter or null."""
    return F.coalesce(F.get(_c(arr), F.lit(i)), F.lit(""))


def pick_token(s: Column | str, i: int) -> Column:
    """Token ``i`` (0-based) after splitting on one space; '' when absent.
    Two spaces in a row give an empty token."""
    return F.coalesce(F.split_part(_c(s), F.lit(" "), F.lit(i + 1)), F.lit(""))


def strip_chars(s: Column | str, chars: str) -> Column:
    """Remove every character of the set ``chars`` from both ends."""
    return F.btrim(_c(s), F.lit(chars))


def drop_thousands_mark(s: Column | str) -> Column:
    """Delete every U+2019 used as a thousands mark; an ASCII apostrophe stays."""
    return F.replace(_c(s), F.lit(THOUSANDS_MARK), F.lit(""))


def decimal_comma(s: Column | str) -> Column:
    """Write a decimal point as a comma: '3.5' becomes '3,5'."""
    return F.translate(_c(s), ".", ",")


def non_empty(s: Column | str) -> Column:
    """The value, or null when it is null or ''."""
    return F.nullif(_c(s), F.lit(""))


def first_non_empty(arr: Column | str) -> Column:
    """First array element that is neither null nor ''; null when none."""
    return F.get(F.filter(_c(arr), lambda x: x.isNotNull() & (x != "")), F.lit(0))


def is_integer_text(s: Column | str) -> Column:
    """True when the text, trimmed of white space, is an optional sign and
    ASCII digits that fit a signed 64-bit integer (null input: false)."""
    return F.coalesce(int_or_null(s).isNotNull(), F.lit(False))


def int_or_null(s: Column | str) -> Column:
    """Integer value of an integer text (see :func:`is_integer_text`), else null."""
    digits = F.regexp_extract(_c(s), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_four_digits(s: Column | str) -> Column:
    """Exactly four Unicode decimal digits, nothing around them."""
    return F.coalesce(_c(s).rlike(FOUR_DIGITS), F.lit(False))


def present(s: Column | str) -> Column:
    """Neither null nor ''."""
    return F.coalesce(_c(s) != "", F.lit(False))


def sentinel_to_null(s: Column | str, value: str) -> Column:
    """The value, or null when it equals ``value`` exactly (e.g. 'unknown')."""
    c = _c(s)
    return F.when(c != F.lit(value), c)


def blank_to_null(s: Column | str) -> Column:
    """'' becomes null; other text stays."""
    return F.nullif(_c(s), F.lit(""))


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when any part is null or the date is invalid."""
    text = F.format_string("%04d-%d-%d", year.cast("int"), month.cast("int"), day.cast("int"))
    valid = (year >= 1) & (year <= 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-M-d"))


def dmy_date_or_null(s: Column | str) -> Column:
    """Parse 'd.m.yyyy' (see :data:`DMY_DATE`) into a date; anything else is null."""
    c = _c(s)
    matched = F.coalesce(c.rlike(DMY_DATE), F.lit(False))
    day = F.trim(F.regexp_extract(c, DMY_DATE, 1)).try_cast("int")
    month = F.regexp_extract(c, DMY_DATE, 2).try_cast("int")
    year = F.regexp_extract(c, DMY_DATE, 3).try_cast("int")
    return F.when(matched, make_date_or_null(year, month, day))


def month_number(s: Column | str) -> Column:
    """'jan'..'dec' (lower case, exact) to 1..12; anything else null."""
    mapping = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _c(s))


def to_boolean(s: Column | str, true_values, false_values) -> Column:
    """Exact-match recoding: listed true values give true, listed false values
    false, anything else (null included) null."""
    c = _c(s)
    return (F.when(c.isin(list(true_values)), F.lit(True))
            .when(c.isin(list(false_values)), F.lit(False)))
