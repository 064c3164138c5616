"""Integer-text parsing rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickbook.functions.numbers import integer_text, long_or_null, unsigned64_or_null
from tickbook.functions.times import format_run_time, run_time


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [("123", Decimal(123)), ("-5", Decimal(-5)), ("+7", Decimal(7)), ("007", Decimal(7)), ("abc", None), ("1.5", None),
     ("1e3", None), ("", None), (None, None), (" 1", None), ("9" * 38, Decimal("9" * 38))],
)
def test_integer_text(spark, text, want):
    assert one(spark, integer_text, text) == want


def test_integer_text_out_of_range_fails(spark):
    with pytest.raises(Exception):
        one(spark, integer_text, "1" + "0" * 38)


def test_integer_text_lenient_out_of_range_is_null(spark):
    assert one(spark, lambda c: integer_text(c, strict=False), "1" + "0" * 38) is None


def test_signed_and_unsigned_ranges(spark):
    assert one(spark, long_or_null, str(2**63 - 1)) == 2**63 - 1
    assert one(spark, long_or_null, str(2**63)) is None
    assert one(spark, unsigned64_or_null, str(2**64 - 1)) == Decimal(2**64 - 1)
    assert one(spark, unsigned64_or_null, str(2**64)) is None
    assert one(spark, unsigned64_or_null, "-1") is None


def test_run_time_text(spark):
    assert str(one(spark, run_time, "2026-11-02 02:00:20")) == "2026-11-02 02:00:20"
    assert str(one(spark, run_time, "2026-11-02 02:00:20.250000")) == "2026-11-02 02:00:20.250000"
    df = spark.createDataFrame([("2026-11-02 05:00:00.25",), ("2026-11-02 05:00:00",)], "v string")
    got = [r[0] for r in df.select(format_run_time(F.col("v").cast("timestamp_ntz"))).collect()]
    assert got == ["2026-11-02 05:00:00.250000", "2026-11-02 05:00:00"]
