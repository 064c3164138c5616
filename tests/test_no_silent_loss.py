"""Values, runs and payloads that must not get lost, duplicated or moved without need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickbook.functions.numbers import long_or_null
from tickbook.operators import accounts, history, reconcile, silver, staging, stats
from tickbook.session import checkpoint_root
from tickbook.sources.tables import Tables
from tickbook.streaming.pool_state import STATE_SCHEMA, latest_pool_rows, merge_pool_state, read_pool_state

RUN = "2026-11-02 05:00:00"
POSITION = "pubkey string, whirlpool string, tick_lower_index int, tick_upper_index int, liquidity string, extraction_timestamp string"


def curve_of(spark, points):
    return spark.createDataFrame(points, "pool string, tick_index int, active_liquidity long").withColumn("active_liquidity", F.col("active_liquidity").cast("decimal(38,0)"))


def test_liquidity_beyond_the_decimal_range_fails_the_job(spark):
    curve = curve_of(spark, [("P", 0, 5)])
    positions = [("a", "P", -8, 8, "5", RUN), ("b", "P", -8, 8, "1" + "0" * 38, RUN), ("c", "P", -8, 8, "None", RUN)]
    run = F.lit(RUN).cast("timestamp_ntz")
    fine = spark.createDataFrame([positions[0], positions[2]], POSITION)
    assert [r.difference for r in reconcile.curve_position_reconciliation(curve, run, fine).collect()] == [0]
    with pytest.raises(Exception, match="out of decimal"):
        reconcile.curve_position_reconciliation(curve, run, spark.createDataFrame(positions, POSITION)).collect()


def test_liquidity_near_price_counts_the_empty_stretch_below_the_curve(spark):
    points = [("P", -10, 100), ("P", 20, 40), ("P", 2000, 0), ("Q", 50, 7)]
    curve = curve_of(spark, points)
    pools = spark.createDataFrame([("P", 0), ("Q", 0), ("R", 0)], "pool_address string, tick_current_index int")
    found = {r.pool_address: tuple(r)[2:5] for r in reconcile.liquidity_near_price(curve, pools).collect()}
    assert found == {"P": (100, 0, 100), "Q": (0, 0, 7), "R": (None, None, None)}


def test_an_older_run_never_replaces_a_newer_state(spark, tmp_path):
    for hour, pool in ((9, "P"), (3, "P"), (4, "Q")):
        merge_pool_state(spark.createDataFrame([(pool, dt.datetime(2026, 11, 2, hour), hour, None, None, None)], STATE_SCHEMA), str(tmp_path))
    assert {(r.pool_address, r.tick_current_index) for r in read_pool_state(spark, str(tmp_path)).collect()} == {("P", 9), ("Q", 4)}


def test_no_account_bytes_are_shuffled_to_classify_or_to_find_positions(spark, sf0001):
    t = Tables(spark, sf0001)
    for df in (accounts.classify_accounts(t.accounts, "raydium"), accounts.positions_for_pools(t.accounts, t.mints)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.split("\n") if "data#" in line and ("Aggregate" in line or "Join" in line)]


def test_text_with_a_final_line_break_is_no_integer(spark):
    assert [r[0] for r in spark.createDataFrame([("12",), ("12\n",)], "t string").select(long_or_null("t")).collect()] == [12, None]


def test_a_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getConf = staticmethod(dict)
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context

    with pytest.raises(ValueError, match="all executors share"):
        checkpoint_root(Session)


def test_every_model_with_liquidity_fails_on_a_value_that_does_not_fit(spark, sf0001):
    t = Tables(spark, sf0001)
    large = F.lit("1" + "0" * 38)
    orca = t.orca_pools_raw.withColumn("whirlpool", F.col("whirlpool").withField("liquidity", large))
    raydium = t.raydium_pools_raw.withColumn("pool", F.col("pool").withField("parsed.data.liquidity", large))
    positions = t.orca_positions_raw.withColumn("liquidity", large)
    models = [
        (staging.stg_orca_pools, orca), (staging.stg_raydium_pools, raydium), (silver.orca_pool_metadata, orca), (silver.raydium_pool_metadata, raydium),
        (history.pool_state_changes, orca), (history.position_lifecycle, positions), (latest_pool_rows, orca), (stats.top_pools_by_liquidity, orca),
    ]
    for model, table in models:
        with pytest.raises(Exception, match="out of decimal"):
            model(table).collect()


@pytest.mark.parametrize("dex, name", [("orca", "TickArray"), ("raydium", "TickArrayState")])
def test_only_copies_of_tick_arrays_are_shuffled(spark, sf0001, tmp_path, dex, name):
    reads = accounts.reads_of_type(Tables(spark, sf0001).accounts, dex, name)
    want = sorted(bytes(r.data) for r in reads.dropDuplicates(["address", "extraction_timestamp"]).collect())
    reads.dropDuplicates(["address", "extraction_timestamp"]).write.parquet(str(tmp_path / "once"))
    once = accounts.accounts_of_type(spark.read.parquet(str(tmp_path / "once")), dex, name)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    some = spark.read.parquet(str(tmp_path / "once"))
    twice = accounts.accounts_of_type(some.union(some.limit(3)), dex, name)
    assert sorted(bytes(r.data) for r in once.collect()) == sorted(bytes(r.data) for r in twice.collect()) == want != []
    assert "BroadcastNestedLoopJoin" not in twice._jdf.queryExecution().executedPlan().toString()
