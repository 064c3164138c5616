"""Runnable jobs, one per published query: each takes a session and the
folder holding the input tables, and returns the query's result.

Jobs that publish a table write it under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.times import run_time
from tickbook.operators import accounts as acc
from tickbook.operators import assembly
from tickbook.operators import bitmap, decode, gold, readiness, history, quality, reconcile, silver, staging, stats, trading
from tickbook.operators.common import latest_run
from tickbook.plans import models, schedule, snapshot_jobs
from tickbook.session import checkpoint_root, work_dir
from tickbook.sources import snapshot_files
from tickbook.sources.tables import Tables


def published_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tickbook/published"


# Staging -----------------------------------------------------------------

def run_stg_orca_pools(spark: SparkSession, root: str) -> DataFrame:
    return models.with_recorded_rules(staging.stg_orca_pools(Tables(spark, root).orca_pools_raw), published_root(spark), "stg_orca_pools")


def run_stg_orca_ticks(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orca_ticks(Tables(spark, root).orca_ticks_raw)


def run_stg_orca_positions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orca_positions(Tables(spark, root).orca_positions_raw)


def run_stg_raydium_pools(spark: SparkSession, root: str) -> DataFrame:
    return models.with_recorded_rules(staging.stg_raydium_pools(Tables(spark, root).raydium_pools_raw), published_root(spark), "stg_raydium_pools")


def run_stg_raydium_ticks(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_raydium_ticks(Tables(spark, root).raydium_ticks_raw)


def run_stg_raydium_protocol_positions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_raydium_protocol_positions(Tables(spark, root).raydium_pools_positions_raw)


def run_stg_raydium_personal_positions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_raydium_personal_positions(Tables(spark, root).raydium_personal_position_raw)


# Silver ------------------------------------------------------------------

def run_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_snapshot(Tables(spark, root).orca_positions_raw)


def run_flatten_orca_ticks(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_orca_ticks(Tables(spark, root).orca_ticks_raw)


def run_orca_tick_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return silver.orca_tick_index(silver.flatten_orca_ticks(t.orca_ticks_raw), t.orca_pools_raw)


def run_flatten_raydium_ticks(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_raydium_ticks(Tables(spark, root).raydium_ticks_raw)


def run_orca_active_liquidity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = silver.orca_active_liquidity(t.orca_ticks_raw, t.orca_pools_raw)
    return models.publish_checked(df, published_root(spark), "orca_active_liquidity", not_null=[])


def run_raydium_active_liquidity(spark: SparkSession, root: str) -> DataFrame:
    df = silver.raydium_active_liquidity(Tables(spark, root).raydium_ticks_raw)
    return models.publish_checked(df, published_root(spark), "raydium_active_liquidity", not_null=[])


# Gold --------------------------------------------------------------------

def run_orca_liquidity_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    curve = gold.orca_liquidity_distribution(silver.orca_kept_slots(t.orca_ticks_raw, t.orca_pools_raw), sort=False)
    # Reading files back doesn't keep their order, so the published table is sorted as it is read.
    return models.publish_checked(curve, published_root(spark), "orca_liquidity_distribution").orderBy("tick_index", "pool")


def run_raydium_liquidity_distribution(spark: SparkSession, root: str) -> DataFrame:
    curve = gold.raydium_liquidity_distribution(silver.raydium_kept_slots(Tables(spark, root).raydium_ticks_raw))
    return models.publish_checked(curve, published_root(spark), "raydium_liquidity_distribution")


def run_orca_token_amounts(spark: SparkSession, root: str) -> DataFrame:
    df = gold.orca_token_amounts(silver.orca_pool_metadata(Tables(spark, root).orca_pools_raw))
    return models.publish_checked(df, published_root(spark), "orca_token_amounts")


def run_raydium_token_amounts(spark: SparkSession, root: str) -> DataFrame:
    df = gold.raydium_token_amounts(Tables(spark, root).raydium_pools_raw)
    return models.publish_checked(df, published_root(spark), "raydium_token_amounts")


def run_orca_pools_metadata(spark: SparkSession, root: str) -> DataFrame:
    df = gold.orca_pools_metadata(silver.orca_pool_metadata(Tables(spark, root).orca_pools_raw))
    return models.publish_checked(df, published_root(spark), "orca_pools_metadata")


def run_raydium_pools_metadata(spark: SparkSession, root: str) -> DataFrame:
    df = gold.raydium_pools_metadata(silver.raydium_pool_metadata(Tables(spark, root).raydium_pools_raw))
    return models.publish_checked(df, published_root(spark), "raydium_pools_metadata")


def run_build_models(spark: SparkSession, root: str) -> DataFrame:
    counts = models.build_models(spark, root, published_root(spark))
    return spark.createDataFrame(counts.collect(), "model string, row_count bigint")


# Quality -----------------------------------------------------------------

def run_source_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.source_quality_checks({name: getattr(t, name) for name in quality.SOURCE_NOT_NULL})


def run_model_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    orca_meta = silver.orca_pool_metadata(t.orca_pools_raw)
    ray_meta = silver.raydium_pool_metadata(t.raydium_pools_raw)
    frames = {
        "stg_orca_pools": staging.stg_orca_pools(t.orca_pools_raw),
        "stg_raydium_pools": staging.stg_raydium_pools(t.raydium_pools_raw),
        "orca_liquidity_distribution": gold.orca_liquidity_distribution(
            silver.orca_kept_slots(t.orca_ticks_raw, t.orca_pools_raw), sort=False
        ),
        "raydium_liquidity_distribution": gold.raydium_liquidity_distribution(silver.raydium_kept_slots(t.raydium_ticks_raw)),
        "orca_token_amounts": gold.orca_token_amounts(orca_meta),
        "raydium_token_amounts": gold.raydium_token_amounts(t.raydium_pools_raw),
        "orca_pools_metadata": orca_meta,
        "raydium_pools_metadata": ray_meta,
    }
    return quality.model_quality_checks(frames)


# History and reconciliation ----------------------------------------------


def run_liquidity_curve_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.liquidity_curve_history(t.orca_ticks_raw, t.orca_pools_raw, t.raydium_ticks_raw)


def run_pool_state_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.pool_state_changes(Tables(spark, root).orca_pools_raw)


def run_position_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return history.position_lifecycle(Tables(spark, root).orca_positions_raw)


def run_stale_pools(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.stale_pools(t.orca_pools_raw, t.raydium_pools_raw)


def run_snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.snapshot_completeness(
        t.orca_pools_raw, t.orca_ticks_raw, t.orca_positions_raw, t.raydium_pools_raw, t.raydium_ticks_raw,
        t.raydium_personal_position_raw,
    )


def run_token_balance_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.token_balance_history(t.orca_pools_raw, t.raydium_pools_raw)


def run_curve_position_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    curve = gold.orca_liquidity_distribution(silver.orca_kept_slots(t.orca_ticks_raw, t.orca_pools_raw), sort=False)
    newest = latest_run(t.orca_ticks_raw, where=F.size("tick_arrays.start_tick_index") > 0).select(F.max(run_time("extraction_timestamp"))).scalar()
    return reconcile.curve_position_reconciliation(curve, newest, t.orca_positions_raw)


def run_protocol_position_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.protocol_position_reconciliation(t.raydium_pools_positions_raw, t.raydium_personal_position_raw)


def run_curve_vs_pool_liquidity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    curve = gold.orca_liquidity_distribution(silver.orca_kept_slots(t.orca_ticks_raw, t.orca_pools_raw), sort=False)
    return reconcile.curve_vs_pool_liquidity(t.orca_pools_raw, curve)


def run_expand_tick_bitmap(spark: SparkSession, root: str) -> DataFrame:
    return bitmap.expand_tick_bitmap(Tables(spark, root).raydium_pools_raw)


def run_resolve_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bitmap.resolve_tick_arrays(t.raydium_pools_raw, t.raydium_ticks_raw)


def run_missing_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bitmap.missing_tick_arrays(t.raydium_pools_raw, t.raydium_ticks_raw)


def run_current_tick_array_start(spark: SparkSession, root: str) -> DataFrame:
    return bitmap.current_tick_array_start(Tables(spark, root).raydium_pools_raw)


def run_approx_distinct_positions_per_pool(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_distinct_positions_per_pool(Tables(spark, root).orca_positions_raw)


def run_approx_range_width_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_range_width_quantiles(Tables(spark, root).orca_positions_raw)


def run_top_pools_by_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_pools_by_liquidity(Tables(spark, root).orca_pools_raw)


def run_dedup_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    df = stats.dedup_raw_snapshots(Tables(spark, root).orca_positions_raw)
    return models.publish_checked(df, published_root(spark), "orca_positions_dedup", not_null=[])


# Accounts ----------------------------------------------------------------


def run_filter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Position accounts of one Orca pool: program, 216 bytes, pool key at byte 8.

    The pool is the smallest Whirlpool account address of the dumps, so the
    job reads only the table it filters.
    """
    t = Tables(spark, root)
    accounts = t.accounts
    pool = acc.accounts_of_type(accounts, "orca", "Whirlpool").agg(F.min("address")).first()[0]
    return acc.filter_accounts(accounts, acc.PROGRAM_IDS["orca"], 216, 8, pool)


def run_classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Raydium account types; rejected reads go to a quarantine table with their reason."""
    classified = acc.classify_accounts(Tables(spark, root).accounts, "raydium")
    out = models.publish_checked(classified, published_root(spark), "raydium_account_types", not_null=[])
    rejected = out.where(~F.col("ok"))
    models.publish_checked(rejected, published_root(spark), "raydium_account_quarantine", not_null=[])
    return out


def run_discover_orca_pools(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.discover_orca_pools(t.accounts, t.mints)


def run_discover_raydium_pools(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.discover_raydium_pools(t.accounts, t.mints)


def run_positions_for_pools(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.positions_for_pools(t.accounts, t.mints)


def run_decode_orca_pools(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_orca_pools(acc.accounts_of_type(Tables(spark, root).accounts, "orca", "Whirlpool"))


def run_decode_orca_positions(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_orca_positions(acc.accounts_of_type(Tables(spark, root).accounts, "orca", "Position"))


def run_decode_orca_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_orca_tick_arrays(acc.accounts_of_type(Tables(spark, root).accounts, "orca", "TickArray"))


def run_decode_raydium_pools(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_raydium_pools(acc.accounts_of_type(Tables(spark, root).accounts, "raydium", "PoolState"))


def run_decode_raydium_personal_positions(spark: SparkSession, root: str) -> DataFrame:
    a = acc.accounts_of_type(Tables(spark, root).accounts, "raydium", "PersonalPositionState")
    return decode.decode_raydium_personal_positions(a)


def run_decode_raydium_protocol_positions(spark: SparkSession, root: str) -> DataFrame:
    a = acc.accounts_of_type(Tables(spark, root).accounts, "raydium", "ProtocolPositionState")
    return decode.decode_raydium_protocol_positions(a)


def run_decode_raydium_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    a = acc.accounts_of_type(Tables(spark, root).accounts, "raydium", "TickArrayState")
    return decode.decode_raydium_tick_arrays(a)


def run_decode_raydium_bitmap_extensions(spark: SparkSession, root: str) -> DataFrame:
    a = acc.accounts_of_type(Tables(spark, root).accounts, "raydium", "TickArrayBitmapExtension")
    return decode.decode_raydium_bitmap_extensions(a)


# Snapshot assembly ---------------------------------------------------------

def run_attach_orca_vaults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = assembly.attach_orca_vaults(t.accounts, t.token_accounts, t.mints)
    return out.select("pool_address", "extraction_hour", "token_vault_a_amount", "token_vault_b_amount")


def run_attach_raydium_vaults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = assembly.attach_raydium_vaults(t.accounts, t.token_accounts, t.mints)
    return out.select("pool_address", "extraction_hour", "tokenVault0", "tokenVault1")


def run_attach_bitmap_extension(spark: SparkSession, root: str) -> DataFrame:
    return assembly.attach_bitmap_extension(Tables(spark, root).accounts)


def run_nest_orca_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pools = acc.pools_by_dump(acc.discover_orca_pools(t.accounts, t.mints))
    return assembly.nest_orca_tick_arrays(t.accounts, pools)


def run_nest_raydium_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    reads = assembly.discovered_pool_reads(t.accounts, t.mints, "raydium")
    return assembly.nest_raydium_tick_arrays(t.accounts, reads)


def run_orca_snapshot_from_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the Orca raw tables of every dump as snapshot files; returns the files written."""
    t = Tables(spark, root)
    return snapshot_jobs.snapshot_from_accounts(spark, "orca", t.accounts, t.token_accounts, t.mints, work_dir(spark, "snapshots"))


def run_raydium_snapshot_from_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the Raydium raw tables of every dump as snapshot files; returns the files written."""
    t = Tables(spark, root)
    return snapshot_jobs.snapshot_from_accounts(spark, "raydium", t.accounts, t.token_accounts, t.mints, work_dir(spark, "snapshots"))


def run_accounts_to_models(spark: SparkSession, root: str) -> DataFrame:
    """Dumps to snapshot files to raw tables to every model; returns the model row counts."""
    t = Tables(spark, root)
    counts = snapshot_jobs.accounts_to_models(
        spark, t.accounts, t.token_accounts, t.mints, work_dir(spark, "snapshots"), work_dir(spark, "models")
    )
    return spark.createDataFrame(counts.collect(), "model string, row_count bigint")


def run_stamp_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Decoded Orca positions stamped with one run time (2026-11-02 05:00:00.25)."""
    import datetime as _dt

    decoded = decode.decode_orca_positions(acc.accounts_of_type(Tables(spark, root).accounts, "orca", "Position"))
    return snapshot_files.stamp_snapshot(decoded.drop("extraction_timestamp"), _dt.datetime(2026, 11, 2, 5, 0, 0, 250000))


def run_write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Writes orca_pools_raw as one snapshot per token and run; returns the files written."""
    raw = Tables(spark, root).orca_pools_raw
    return snapshot_files.write_snapshot(
        raw, work_dir(spark, "snapshots"), "orca", "pool", F.col("whirlpool.token"), run_time("extraction_timestamp")
    )


# Readiness ---------------------------------------------------------------

def run_ready_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest runs of both exchanges if both are later than the given cursors; the models are then rebuilt and the cursors advanced.

    The advanced cursors are kept for each folder of tables, so a second call finds the models built and leaves them.
    """
    t = Tables(spark, root)
    ready = readiness.ready_snapshots(t.orca_pools_raw, t.raydium_pools_raw, t.cursors)
    found = spark.createDataFrame(ready.collect(), ready.schema)
    state = f"{checkpoint_root(spark)}/tickbook/cursors/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    schedule.rebuild_if_ready(spark, root, state, published_root(spark), initial_cursors=t.cursors)
    return found


def run_pool_price_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.pool_price_history(t.orca_pools_raw, t.raydium_pools_raw)


def run_cross_exchange_depth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.cross_exchange_depth(t.orca_pools_raw, t.raydium_pools_raw, t.mints)


def run_liquidity_near_price(spark: SparkSession, root: str) -> DataFrame:
    """Per pool of both exchanges: liquidity at the current tick and its range within 1,000 ticks."""
    t = Tables(spark, root)
    orca_curve = gold.orca_liquidity_distribution(silver.orca_kept_slots(t.orca_ticks_raw, t.orca_pools_raw), sort=False)
    ray_curve = gold.raydium_liquidity_distribution(silver.raydium_kept_slots(t.raydium_ticks_raw)).withColumnRenamed("poolId", "pool")
    orca_runs = history.orca_pool_runs(t.orca_pools_raw)
    orca_pools = orca_runs.where(F.col("extraction_timestamp") == orca_runs.select(F.max("extraction_timestamp")).scalar())
    ray_runs = history.raydium_pool_runs(t.raydium_pools_raw)
    ray_pools = ray_runs.where(F.col("extraction_timestamp") == ray_runs.select(F.max("extraction_timestamp")).scalar()).select(
        "pool_address", F.col("current_tick").alias("tick_current_index")
    )
    orca = reconcile.liquidity_near_price(orca_curve, orca_pools.select("pool_address", "tick_current_index"))
    ray = reconcile.liquidity_near_price(ray_curve, ray_pools)
    return orca.select(F.lit("orca").alias("dex"), "*").unionByName(ray.select(F.lit("raydium").alias("dex"), "*"))


def run_pool_trading_volume(spark: SparkSession, root: str) -> DataFrame:
    return trading.pool_trading_volume(Tables(spark, root).raydium_pools_raw)


def run_position_token_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trading.position_token_amounts(
        trading.positions(t.orca_positions_raw, t.raydium_personal_position_raw), trading.pool_states(t.orca_pools_raw, t.raydium_pools_raw)
    )


def run_position_uncollected_fees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trading.position_uncollected_fees(
        trading.positions(t.orca_positions_raw, t.raydium_personal_position_raw),
        trading.pool_states(t.orca_pools_raw, t.raydium_pools_raw),
        trading.tick_growths(t.orca_ticks_raw, t.orca_pools_raw, t.raydium_ticks_raw),
    )


def run_swap_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trading.swap_quotes(t.orca_pools_raw, t.orca_ticks_raw, t.raydium_pools_raw, t.raydium_ticks_raw)
