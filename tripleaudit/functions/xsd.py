"""XML Schema datatypes: lexical validity and typed values of literals.

Spark's casts are looser than XSD (``'yes'`` casts to true, ``'2017'`` to a
date), so every typed value is guarded by the lexical pattern of its
datatype (XSD 1.1 Part 2).  All datatypes handled here collapse white space,
so surrounding XML white space is allowed and removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .terms import XSD

XSD_LONG = XSD + "long"
XSD_UNSIGNED_LONG = XSD + "unsignedLong"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_LANGUAGE = XSD + "language"

# The datatypes whose lexical space is checked.
CHECKED_DATATYPES = (
    XSD_LONG,
    XSD_UNSIGNED_LONG,
    XSD_DOUBLE,
    XSD_BOOLEAN,
    XSD_DATE,
    XSD_DATETIME,
    XSD_LANGUAGE,
)

LONG_MAX = "9223372036854775807"
LONG_MIN_ABS = "9223372036854775808"
UNSIGNED_LONG_MAX = "18446744073709551615"

_XML_SPACE = " \t\r\n"

_INTEGER = r"^[+\-]?[0-9]+$"
_DOUBLE = r"^(?:[+\-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+\-]?[0-9]+)?|[+\-]?INF|NaN)$"
_TZ = r"(?:Z|[+\-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
_YEAR = r"-?(?:[1-9][0-9]{3,}|0[0-9]{3})"
_DATE = rf"^({_YEAR})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]){_TZ}$"
_DATETIME = (
    rf"^({_YEAR})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"T(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|24:00:00(?:\.0+)?)"
    rf"{_TZ}$"
)
_LANGUAGE = r"^[a-zA-Z]{1,8}(?:-[a-zA-Z0-9]{1,8})*$"
_PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def collapse(lexical: Column) -> Column:
    """Remove surrounding XML white space (the datatypes here collapse it)."""
    return F.btrim(lexical, F.lit(_XML_SPACE))


def _digits_within(lexical: Column, maximum: str) -> Column:
    """True when an unsigned digit string is at most ``maximum``.

    Leading zeros are dropped, then the lengths and, at equal length, the
    strings are compared; no numeric cast can overflow.
    """
    digits = F.regexp_replace(lexical, r"^0+(?=[0-9])", "")
    return (F.length(digits) < len(maximum)) | (
        (F.length(digits) == len(maximum)) & (digits <= F.lit(maximum))
    )


def _long_ok(s: Column) -> Column:
    sign_neg = s.startswith("-")
    digits = F.regexp_replace(s, r"^[+\-]", "")
    return s.rlike(_INTEGER) & F.when(sign_neg, _digits_within(digits, LONG_MIN_ABS)).otherwise(
        _digits_within(digits, LONG_MAX)
    )


def _unsigned_long_ok(s: Column) -> Column:
    # nonNegativeInteger allows a '+' sign, and '-0' names zero.
    digits = F.regexp_replace(s, r"^\+", "")
    return (s.rlike(r"^\+?[0-9]+$") & _digits_within(digits, UNSIGNED_LONG_MAX)) | s.rlike(r"^-0+$")


def _real_day(s: Column, pattern: str) -> Column:
    """The (year, month, day) groups of ``pattern`` name a real calendar day."""
    y = F.regexp_extract(s, pattern, 1)
    m = F.regexp_extract(s, pattern, 2)
    d = F.regexp_extract(s, pattern, 3)
    # Leap years repeat every 400 years, so a year's last four digits decide, however long it is.
    year = F.right(y, F.lit(4)).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month, day = m.try_cast("int"), d.try_cast("int")
    last = (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return F.coalesce(year.isNotNull() & (day <= last), F.lit(False))


def is_valid(lexical: Column, datatype: Column) -> Column:
    """True when ``lexical`` is in the lexical space of ``datatype``.

    Null for datatypes outside ``CHECKED_DATATYPES``.
    """
    s = collapse(lexical)
    return (
        F.when(datatype == XSD_LONG, _long_ok(s))
        .when(datatype == XSD_UNSIGNED_LONG, _unsigned_long_ok(s))
        .when(datatype == XSD_DOUBLE, s.rlike(_DOUBLE))
        .when(datatype == XSD_BOOLEAN, s.isin("true", "false", "1", "0"))
        .when(datatype == XSD_DATE, s.rlike(_DATE) & _real_day(s, _DATE))
        .when(datatype == XSD_DATETIME, s.rlike(_DATETIME) & _real_day(s, _DATETIME))
        .when(datatype == XSD_LANGUAGE, s.rlike(_LANGUAGE))
    )


def long_value(lexical: Column, datatype: Column) -> Column:
    s = collapse(lexical)
    return F.when((datatype == XSD_LONG) & _long_ok(s), s.try_cast("bigint"))


def unsigned_long_value(lexical: Column, datatype: Column) -> Column:
    s = collapse(lexical)
    return F.when(
        (datatype == XSD_UNSIGNED_LONG) & _unsigned_long_ok(s),
        F.regexp_replace(s, r"^[+\-]", "").try_cast("decimal(20,0)"),
    )


def double_value(lexical: Column, datatype: Column) -> Column:
    s = collapse(lexical)
    value = (
        F.when(s.isin("INF", "+INF"), F.lit(float("inf")))
        .when(s == "-INF", F.lit(float("-inf")))
        .when(s == "NaN", F.lit(float("nan")))
        .otherwise(s.try_cast("double"))
    )
    return F.when((datatype == XSD_DOUBLE) & s.rlike(_DOUBLE), value)


def bool_value(lexical: Column, datatype: Column) -> Column:
    s = collapse(lexical)
    return F.when(datatype == XSD_BOOLEAN, F.when(s.isin("true", "1"), True).when(s.isin("false", "0"), False))


def date_value(lexical: Column, datatype: Column) -> Column:
    """The date of an ``xsd:date`` written exactly as ``YYYY-MM-DD``."""
    s = collapse(lexical)
    ok = (datatype == XSD_DATE) & s.rlike(_PLAIN_DATE) & _real_day(s, _DATE)
    return F.when(ok, F.try_to_date(s, "yyyy-MM-dd"))


def epoch_millis_timestamp(millis: Column) -> Column:
    """A timestamp from milliseconds since 1970-01-01 UTC (decimal or long).

    Values beyond what a Spark timestamp holds give null.
    """
    return F.when(
        millis.between(F.lit(-9223372036854775), F.lit(9223372036854775)),
        F.timestamp_millis(millis.cast("bigint")),
    )
