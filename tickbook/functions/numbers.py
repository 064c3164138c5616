"""Reading wide integers kept as decimal text.

Chain data carries 64- and 128-bit integers as text. These helpers turn
that text into Spark numbers with explicit rules: an optional sign and
digits only ("integer text"); anything else becomes null, never a
rounded or exponent-parsed value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
MAX_U64 = Decimal(2**64 - 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def decimal_or_null(c, precision: int = 38) -> Column:
    """Integer text as decimal(precision,0), null when malformed.

    A well-formed value with more digits does not fit: the job fails on it,
    since a silently dropped value would corrupt sums and rankings.
    """
    c = _col(c)
    digits = F.regexp_replace(F.regexp_replace(c, r"^[+-]", ""), r"^0+(?=.)", "")
    large = F.raise_error(F.concat(F.lit(f"integer out of decimal({precision},0) range: "), c))
    return F.when(is_integer_text(c), F.when(F.length(digits) > precision, large).otherwise(c.cast(f"decimal({precision},0)")))


def integer_text(c, strict: bool = True) -> Column:
    """Integer text as decimal(38,0), null when malformed; a larger value fails the job, or without ``strict`` reads as null."""
    return decimal_or_null(c) if strict else F.when(is_integer_text(c), _col(c).try_cast("decimal(38,0)"))


def long_or_null(c) -> Column:
    """Integer text within the signed 64-bit range as bigint, else null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def unsigned64_or_null(c) -> Column:
    """Integer text within 0 .. 2^64-1 as decimal(20,0), else null."""
    v = integer_text(c, strict=False)
    return F.when((v >= 0) & (v <= F.lit(MAX_U64)), v.cast("decimal(20,0)"))


def double_or_null(c) -> Column:
    """Numeric text as double, null when it is not a number."""
    return _col(c).try_cast("double")
