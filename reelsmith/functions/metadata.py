"""Column expressions for saved metadata lookup responses.

A response body is decoded once with ``from_json`` against a fixed schema; a body that is
not a JSON object gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, parse_int64, strip_ws

# Response classes, in the order the gate tests them.
OK = "ok"
NOT_FOUND = "not_found"
HTTP_ERROR = "http_error"
EXCEPTION = "exception"
MISSING = "missing"

# Members of the response body that the engine reads.
BODY_MEMBERS = (
    "Response:string, Error:string, imdbID:string, Director:string, Plot:string, "
    "BoxOffice:string, Runtime:string"
)

# Values that stand for 'no value' in the metadata text fields (any case).
SENTINELS = ("N/A", "")


# A body up to its next member value that is a number, and that number.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_NUMBER = (
    rf'(?s)\G((?:{_STRING}|[^":]++|:(?![ \t\r\n]*+-?[0-9]))*+:[ \t\r\n]*+)'
    r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}])')


def quote_numbers(body: Column) -> Column:
    """JSON text with the numbers among its member values made strings, which keeps their digits as written."""
    return F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"')


def decode_body(body: Column | str) -> Column:
    """Struct of the body's members; null unless the body is one JSON object and nothing else.

    The body is parsed as the only item of an array, so that text after the object, which a
    parser of single objects would not read, makes it invalid.
    """
    b = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), quote_numbers(b), F.lit("]")), f"array<struct<{BODY_MEMBERS}>>", strict)
    return F.when(F.btrim(b, F.lit(" \t\n\r")).startswith("{") & (F.size(items) == 1), F.get(items, F.lit(0)))


def response_class(status: Column, body: Column, decoded: Column) -> Column:
    """'http_error', 'exception', 'ok' or 'not_found' for one saved call."""
    return (
        F.when(status.isNotNull() & (status != 200), F.lit(HTTP_ERROR))
        .when(status.isNull() | body.isNull() | decoded.isNull(), F.lit(EXCEPTION))
        .when(decoded["Response"].eqNullSafe(F.lit("True")), F.lit(OK))
        .otherwise(F.lit(NOT_FOUND))
    )


def null_sentinel(c: Column) -> Column:
    """Null for null, blank or 'N/A' in any case; any other value unchanged."""
    return F.when(~F.upper(strip_ws(c)).isin(*SENTINELS), c)


def box_office_dollars(text: Column) -> Column:
    """Whole dollars from box-office text such as '$1,234,567'; cents or currencies give null."""
    cleaned = F.translate(strip_ws(text), "$,", "")
    return F.when(~F.upper(strip_ws(text)).isin(*SENTINELS), parse_int64(cleaned))


def runtime_minutes(text: Column) -> Column:
    """Minutes from runtime text such as '81 min' or '81'; other forms give null."""
    s = strip_ws(F.lower(text))
    without_unit = F.when(s.endswith(" min"), F.replace(s, F.lit(" min"), F.lit(""))).otherwise(s)
    return parse_int64(without_unit)


__all__ = [
    "OK", "NOT_FOUND", "HTTP_ERROR", "EXCEPTION", "MISSING", "BODY_MEMBERS", "WS",
    "decode_body", "response_class", "null_sentinel",
    "box_office_dollars", "runtime_minutes",
]
