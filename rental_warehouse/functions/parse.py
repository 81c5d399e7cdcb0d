"""Lenient parsing: bad text becomes NULL instead of failing the job.

ANSI mode is on in Spark 4, so plain casts raise on bad input; these helpers use
``try_cast`` and ``try_to_date`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rental_warehouse.functions.text import strip_ws

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"  # year 0 names no real day
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_price(col: Column | str) -> Column:
    """Nightly price text such as ``$1,234.00`` as ``decimal(12,2)``.

    Every ``$`` and ``,`` is removed and surrounding white space ignored; the
    rest must be a decimal number (an exponent is allowed). Anything else,
    including amounts too large for the type, gives NULL.
    """
    s = strip_ws(F.translate(_c(col), "$,", ""))
    return F.when(s.rlike(_FLOAT), s.try_cast("decimal(12,2)"))


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real day, after stripping white space; else NULL."""
    c = _c(col)
    size, s = F.octet_length(c), strip_ws(c)
    # The pattern fixes the layout; the cast then rejects impossible days. Only longer text can have white space around a date.
    return F.when((size == 10) & c.rlike(_ISO_DATE), c.try_cast("date")).when((size > 10) & s.rlike(_ISO_DATE), s.try_cast("date"))


def lenient_integer(col: Column | str, spark_type: str = "bigint") -> Column:
    """Text to an integer type.

    An optional sign and digits are read exactly (no float round trip, so ids
    above 2^53 survive); a decimal fraction is truncated toward zero; anything
    else, or a value out of range, is NULL.
    """
    s = strip_ws(_c(col))
    whole = F.when(s.rlike(_INTEGER), s.try_cast(spark_type))
    frac = F.when(
        s.rlike(_DECIMAL),
        F.regexp_extract(s, r"^([+-]?[0-9]*)", 1),
    )
    frac_int = F.when(frac.isin("", "+", "-"), F.lit("0")).otherwise(frac).try_cast(spark_type)
    return F.coalesce(whole, frac_int)


def lenient_double(col: Column | str) -> Column:
    """Text to double; decimal and exponent notation only, NaN and infinities NULL."""
    s = strip_ws(_c(col))
    value = s.try_cast("double")
    return F.when(s.rlike(_FLOAT) & (F.abs(value) != float("inf")), value)


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
