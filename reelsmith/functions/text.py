"""Column expressions for titles, years, integers and times.

All of them are built from Spark SQL functions, so they stay inside whole-stage
code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for the Unicode White_Space property.
WS = r"\p{IsWhite_Space}"

# Epoch seconds that still convert to a date-time; beyond them the value is null.
EPOCH_SECONDS_MIN = -9_223_372_036
EPOCH_SECONDS_MAX = 9_223_372_036


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces, as trim does)."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+\z", "")


def parse_int64(c: Column | str) -> Column:
    """Strict integer parse: optional outer white space, optional sign, ASCII digits.

    Anything else, and values beyond 64 bits, give null.
    """
    digits = F.regexp_extract(_col(c), rf"^{WS}*([+-]?[0-9]+){WS}*\z", 1)
    return digits.try_cast("bigint")


def parse_number(c: Column | str) -> Column:
    """Finite number from decimal text in ASCII digits, with optional outer white space, sign and exponent.

    Anything else gives null.
    """
    form = rf"^{WS}*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){WS}*\z"
    number = F.regexp_extract(_col(c), form, 1).try_cast("double")
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def release_year(title: Column | str) -> Column:
    """Year in the last parenthetical of a title, or null.

    The title must end in ')' once stripped and contain '('; the text after its
    last '(' loses ')' at both ends and must then be an integer.
    """
    t = _col(title)
    after_last_paren = F.substring_index(t, "(", -1)
    inner = F.regexp_replace(after_last_paren, r"^\)+|\)+\z", "")
    return F.when(strip_ws(t).endswith(")") & t.contains("("), parse_int64(inner))


def decade(year: Column | str) -> Column:
    """Decade label: the year floored to a multiple of ten, then 's' (-5 gives '-10s').

    Decimal arithmetic keeps every 64-bit year exact and free of overflow.
    """
    y = _col(year).cast("decimal(20,0)")
    floored = F.floor(y / F.lit(10)) * F.lit(10)
    return F.concat(floored.cast("decimal(22,0)").cast("string"), F.lit("s"))


def lookup_title(title: Column | str) -> Column:
    """Title sent to the metadata lookup: stripped, trailing ' (...)' groups removed."""
    pieces = F.split(strip_ws(title), r" \(")
    last_kept = F.array_max(F.transform(pieces, lambda piece, i: F.when(~piece.endswith(")"), i)))
    return F.array_join(F.slice(pieces, 1, F.coalesce(last_kept, F.lit(0)) + 1), " (")


def lookup_year(year: Column | str) -> Column:
    """Year sent to the metadata lookup: a null or zero year is not sent."""
    y = _col(year)
    return F.when(y != 0, y)


def epoch_to_iso(seconds: Column | str) -> Column:
    """UTC 'YYYY-MM-DDTHH:MM:SS' text of epoch seconds, independent of any time zone.

    Pure integer arithmetic: whole days become a date, the rest the time of day.  The digits are
    padded one by one, as ``format_string`` takes several times as long.
    """
    s = F.when(_col(seconds).between(EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX), _col(seconds))
    second_of_day = F.pmod(s, F.lit(86400))
    days = ((s - second_of_day) / F.lit(86400)).cast("int")

    def two_digits(number: Column) -> Column:
        return F.lpad(number.cast("int").cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"), F.lit("T"), two_digits(second_of_day / 3600),
        F.lit(":"), two_digits(second_of_day % 3600 / 60), F.lit(":"), two_digits(second_of_day % 60))


def is_missing_number(c: Column | str) -> Column:
    """True for null and for NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)
