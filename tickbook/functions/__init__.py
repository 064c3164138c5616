"""Column-level building blocks shared by the operators."""

from tickbook.functions.numbers import (
    decimal_or_null,
    double_or_null,
    integer_text,
    long_or_null,
    unsigned64_or_null,
)
from tickbook.functions.times import dump_hour, format_run_time, run_time

__all__ = [
    "decimal_or_null",
    "double_or_null",
    "dump_hour",
    "format_run_time",
    "integer_text",
    "long_or_null",
    "run_time",
    "unsigned64_or_null",
]
