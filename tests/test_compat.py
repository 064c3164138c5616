"""The compatibility variants reproduce the original pipeline's numbers.

All pool and tick rows here are made up for the tests.
"""

from pyspark.sql import functions as F

from tests.test_edge_cases import POOLS_DDL, TICKS_DDL, TS1, TS2, basic_ticks, pool_row
from tickbook.operators import compat


def curve(spark, pools, ticks):
    p = spark.createDataFrame(pools, POOLS_DDL)
    t = spark.createDataFrame(ticks, TICKS_DDL)
    return compat.orca_liquidity_distribution_compat(compat.orca_active_liquidity_compat(t, p)).collect()


def test_spacing_join_fans_out_over_snapshots(spark):
    rows = curve(spark, [pool_row("P", TS1, 10), pool_row("P", TS2, 10)], [basic_ticks(TS2)])
    assert len(rows) == 8
    assert max(int(r.active_liquidity) for r in rows) == 300


def test_missing_pool_row_collapses_onto_start(spark):
    rows = curve(spark, [pool_row("Q", TS2, 10)], [basic_ticks(TS2)])
    assert {r.tick_index for r in rows} == {-440}


def test_array_start_floored_twice(spark):
    df = spark.createDataFrame([(t,) for t in (-61, -60, -1, 0, 59)], "t int")
    got = [r[0] for r in df.select(compat.array_start_compat(F.col("t"), F.lit(1))).collect()]
    assert got == [-180, -60, -120, 0, 0]


def test_unsigned_current_tick(spark):
    df = spark.createDataFrame([(-1,), (5,)], "t int")
    assert [r[0] for r in df.select(compat.tick_current_compat(F.col("t"))).collect()] == [4294967295, 5]
