"""Sketch-based and ranked summaries of positions and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_or_null
from tickbook.operators.common import latest_run
from tickbook.operators.history import orca_pool_runs

HLL_LG_K = 14


def position_sketches_by_run(positions_raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of position keys per Orca pool and run.

    Sketches merge exactly, so this table can be appended run by run and
    never rebuilt: a new run adds its own sketches only.
    """
    return positions_raw.groupBy("whirlpool", "extraction_timestamp").agg(F.hll_sketch_agg("pubkey", lg_k).alias("sketch"))


def distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge per-run sketches into one estimate per pool."""
    return sketches.groupBy("whirlpool").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("distinct_positions")
    )


def approx_distinct_positions_per_pool(positions_raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct positions each Orca pool has held over all runs.

    A HyperLogLog sketch per pool (lg_k=14: about 0.8% standard error,
    exact for small counts), built as per-run sketches merged per pool.
    Sketches are built map-side and merged, so the shuffle carries small
    sketches, whatever a pool's size; repeated rows do not change them.
    """
    return distinct_from_sketches(position_sketches_by_run(positions_raw, lg_k))


def approx_range_width_quantiles(positions_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of range widths per Orca pool in the latest run.

    ``percentile_approx`` keeps a bounded quantile summary per pool (rank
    error about n / accuracy), merged across partitions.
    """
    latest = latest_run(positions_raw).dropDuplicates(["pubkey"])
    width = (F.col("tick_upper_index") - F.col("tick_lower_index")).cast("int")
    return latest.groupBy("whirlpool").agg(
        F.count(F.lit(1)).alias("positions"),
        F.percentile_approx(width, 0.5, accuracy).cast("int").alias("p50_width"),
        F.percentile_approx(width, 0.9, accuracy).cast("int").alias("p90_width"),
    )


def top_pools_by_liquidity(pools_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest-run Orca pools with the most in-range liquidity (ties by address)."""
    runs = orca_pool_runs(pools_raw)
    newest = runs.select(F.max("extraction_timestamp")).scalar()
    cand = runs.where(F.col("extraction_timestamp") == newest).select(
        "pool_address",
        F.col("mint_a").alias("token_mint_a"),
        F.col("mint_b").alias("token_mint_b"),
        decimal_or_null("liquidity_text").alias("liquidity"),
    ).where(F.col("liquidity").isNotNull())
    top = cand.orderBy(F.col("liquidity").desc(), F.col("pool_address").asc()).limit(k)
    w = Window.orderBy(F.col("liquidity").desc(), F.col("pool_address").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pool_address", "token_mint_a", "token_mint_b", "liquidity")


def dedup_raw_snapshots(positions_raw: DataFrame) -> DataFrame:
    """One row per (pubkey, run text): rows sharing both are exact copies."""
    return positions_raw.dropDuplicates(["pubkey", "extraction_timestamp"])

