"""Snapshot run times.

Raw tables keep the run time as naive local text ``YYYY-MM-DD HH:MM:SS``
with an optional ``.ffffff`` fraction; decoded accounts carry a
timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_time(c="extraction_timestamp") -> Column:
    """Run-time text read as timestamp_ntz (a missing fraction is zero)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("timestamp_ntz")


def newest_first(ts: Column) -> Column:
    """Sort key that puts later zoneless times first, whatever the session's time zone; nulls come first."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - ts


def format_run_time(ts: Column) -> Column:
    """A timestamp as run-time text, omitting a zero fraction and its dot."""
    return F.when(
        F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def dump_hour(c="extraction_timestamp") -> Column:
    """The clock hour an account read belongs to: one dump per hour."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", c).cast("timestamp_ntz")
