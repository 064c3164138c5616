"""Run-over-run views of the snapshot history.

These answer questions across runs rather than about the latest one:
per-run curves, pool state changes, position lifecycles, stale pools,
capture completeness and vault balance history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_or_null, integer_text, unsigned64_or_null
from tickbook.functions.times import dump_hour, newest_first, run_time
from tickbook.operators.common import pick_one, running_sum
from tickbook.operators.silver import orca_kept_slots, raydium_kept_slots


def orca_curves_by_run(ticks_raw: DataFrame, pools_raw: DataFrame) -> DataFrame:
    """The Orca curve of every pool in every run: ``pool, extraction_timestamp, tick_index, active_liquidity``."""
    active = orca_kept_slots(ticks_raw, pools_raw, latest=False)
    return running_sum(
        active.select("pool", "extraction_timestamp", "tick_index", "liquidity_net", "_bucket"),
        ["pool", "extraction_timestamp"],
        "tick_index",
        "liquidity_net",
        "active_liquidity",
        bucket="_bucket",
    ).select("pool", "extraction_timestamp", "tick_index", "active_liquidity")


def raydium_curves_by_run(ticks_raw: DataFrame) -> DataFrame:
    """The Raydium curve of every pool in every run."""
    active = raydium_kept_slots(ticks_raw, latest=False)
    return running_sum(
        active.select("poolId", "extraction_timestamp", "tick_index", "liquidity_net", "_bucket"),
        ["poolId", "extraction_timestamp"],
        "tick_index",
        "liquidity_net",
        "active_liquidity",
        bucket="_bucket",
    ).select(F.col("poolId").alias("pool"), "extraction_timestamp", "tick_index", "active_liquidity")


def liquidity_curve_history(orca_ticks: DataFrame, orca_pools: DataFrame, raydium_ticks: DataFrame) -> DataFrame:
    """Curves of both exchanges for every run, as if each run were the latest."""
    orca = orca_curves_by_run(orca_ticks, orca_pools).select(F.lit("orca").alias("dex"), "*")
    ray = raydium_curves_by_run(raydium_ticks).select(F.lit("raydium").alias("dex"), "*")
    return orca.unionByName(ray)


def orca_pool_runs(pools_raw: DataFrame, *more: Column) -> DataFrame:
    """One Orca pool row per (pool_address, run), with ``more`` columns: a repeat keeps its smallest token."""
    rows = pools_raw.select(
        F.col("whirlpool.pubkey").alias("pool_address"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
        F.col("whirlpool.token").alias("token"),
        F.col("whirlpool.tick_current_index").alias("tick_current_index"),
        F.col("whirlpool.liquidity").alias("liquidity_text"),
        F.col("whirlpool.token_mint_a").alias("mint_a"),
        F.col("whirlpool.token_mint_b").alias("mint_b"),
        F.col("token_vault_a_amount.amount").alias("amount_a_text"),
        F.col("token_vault_b_amount.amount").alias("amount_b_text"),
        *more,
    )
    return pick_one(rows, ["pool_address", "extraction_timestamp"], [F.struct(F.col("token").isNull(), F.col("token"))])


def raydium_pool_runs(pools_raw: DataFrame, *more: Column) -> DataFrame:
    """One Raydium pool row per (pool_address, run), with ``more`` columns: a repeat keeps its latest fetch time."""
    fetched = run_time("timestamp")
    rows = pools_raw.select(
        F.col("pool.address").alias("pool_address"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
        fetched.alias("fetched"),
        F.col("pool.parsed.data.tokenMint0").alias("mint_a"),
        F.col("pool.parsed.data.tokenMint1").alias("mint_b"),
        F.col("tokenVault0.balance").alias("amount_a_text"),
        F.col("tokenVault1.balance").alias("amount_b_text"),
        F.col("tokenVault0.amount").alias("vault0_amount"),
        F.col("currentTick").alias("current_tick"),
        F.col("tickSpacing").alias("tick_spacing"),
        F.col("currentArrayStart").alias("stored_start"),
        F.col("pool.parsed.data.liquidity").alias("liquidity_text"),
        *more,
    )
    order = [
        F.struct(F.col("fetched").isNull(), newest_first(F.col("fetched"))),
        F.col("vault0_amount").try_cast("double"),
        F.col("vault0_amount"),
    ]
    return pick_one(rows, ["pool_address", "extraction_timestamp"], order)


def pool_state_changes(pools_raw: DataFrame) -> DataFrame:
    """Run-over-run change of each Orca pool's current tick and liquidity.

    Runs where a pool is absent are skipped; the previous run is the pool's
    previous appearance. The window holds one row per run of one pool.
    """
    runs = orca_pool_runs(pools_raw).select(
        "pool_address", "extraction_timestamp", "tick_current_index", decimal_or_null("liquidity_text").alias("liquidity")
    )
    w = Window.partitionBy("pool_address").orderBy("extraction_timestamp")
    prev_ts = F.lag("extraction_timestamp").over(w)
    prev_tick = F.lag("tick_current_index").over(w)
    prev_liq = F.lag("liquidity").over(w)
    return runs.select(
        "pool_address",
        "extraction_timestamp",
        prev_ts.alias("prev_extraction_timestamp"),
        "tick_current_index",
        (F.col("tick_current_index") - prev_tick).cast("int").alias("tick_change"),
        "liquidity",
        (F.col("liquidity") - prev_liq).cast("decimal(38,0)").alias("liquidity_change"),
    )


def position_lifecycle(positions_raw: DataFrame) -> DataFrame:
    """First and last sighting, run count and open state of every Orca position."""
    rows = positions_raw.select("pubkey", "whirlpool", "liquidity", run_time("extraction_timestamp").alias("ts"))
    newest = rows.select(F.max("ts")).scalar()
    agg = rows.groupBy("pubkey").agg(
        F.min("whirlpool").alias("whirlpool"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct("ts").alias("runs_seen"),
        F.max_by("liquidity", "ts").alias("_last_text"),
    )
    return agg.select(
        "pubkey",
        "whirlpool",
        "first_seen",
        "last_seen",
        "runs_seen",
        (F.col("last_seen") == newest).alias("open_now"),
        decimal_or_null("_last_text").alias("last_liquidity"),
    )


def stale_pools(orca_pools: DataFrame, raydium_pools: DataFrame) -> DataFrame:
    """Pools seen in some run but absent from their exchange's latest run."""

    def one(dex: str, df: DataFrame, addr: str) -> DataFrame:
        rows = df.select(F.col(addr).alias("pool_address"), run_time("extraction_timestamp").alias("ts"))
        newest = rows.select(F.max("ts")).scalar()
        return (
            rows.groupBy("pool_address")
            .agg(F.max("ts").alias("last_seen"), F.count_distinct("ts").alias("runs_seen"))
            .where(F.col("last_seen") < newest)
            .select(F.lit(dex).alias("dex"), "pool_address", "last_seen", "runs_seen")
        )

    return one("orca", orca_pools, "whirlpool.pubkey").unionByName(one("raydium", raydium_pools, "pool.address"))


def _metric(df: DataFrame, **metrics) -> DataFrame:
    names = ["pools", "tick_rows", "tick_arrays", "positions", "duplicate_rows"]
    return df.select("extraction_timestamp", *[metrics.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def snapshot_completeness(
    orca_pools: DataFrame,
    orca_ticks: DataFrame,
    orca_positions: DataFrame,
    raydium_pools: DataFrame,
    raydium_ticks: DataFrame,
    raydium_personal: DataFrame,
) -> DataFrame:
    """Per exchange and run: pools, tick rows and arrays, positions and duplicated position rows.

    Each table is aggregated by run on its own (partial aggregation, small
    output); the per-table counts are then stacked and summed, so no join
    is needed to line the tables up.
    """
    ts = run_time("extraction_timestamp").alias("extraction_timestamp")

    def per_run(df: DataFrame, **aggs) -> DataFrame:
        return _metric(df.groupBy(ts).agg(*[a.alias(k) for k, a in aggs.items()]), **{k: F.col(k) for k in aggs})

    def exchange(dex: str, pools: DataFrame, pool_col: str, ticks: DataFrame, arrays, positions: DataFrame, key: str) -> DataFrame:
        # Position rows equal in run and key are copies, so the rows beyond the first
        # copy are the rows minus the distinct keys: no full-row comparison needed.
        parts = [
            per_run(pools, pools=F.count_distinct(F.col(pool_col))),
            per_run(ticks, tick_rows=F.count(F.lit(1)), tick_arrays=F.sum(arrays)),
            per_run(
                positions,
                positions=F.count_distinct(F.col(key)),
                duplicate_rows=F.count(F.lit(1)) - F.count_distinct(F.col(key)),
            ),
        ]
        stacked = reduce(DataFrame.unionByName, parts)
        return (
            stacked.where(F.col("extraction_timestamp").isNotNull())
            .groupBy("extraction_timestamp")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["pools", "tick_rows", "tick_arrays", "positions", "duplicate_rows"]])
            .select(F.lit(dex).alias("dex"), "*")
        )

    orca = exchange(
        "orca", orca_pools, "whirlpool.pubkey", orca_ticks, F.coalesce(F.size("tick_arrays.start_tick_index"), F.lit(0)), orca_positions, "pubkey"
    )
    ray = exchange(
        "raydium",
        raydium_pools,
        "pool.address",
        raydium_ticks,
        F.coalesce(F.size(F.json_object_keys("tickArrays")), F.lit(0)),
        raydium_personal,
        "nftMint",
    )
    return orca.unionByName(ray)


def token_balance_history(orca_pools: DataFrame, raydium_pools: DataFrame) -> DataFrame:
    """Vault balances in base units for every pool of both exchanges in every run."""

    def cols(dex: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(dex).alias("dex"),
            "pool_address",
            "extraction_timestamp",
            "mint_a",
            "mint_b",
            unsigned64_or_null("amount_a_text").alias("amount_a"),
            unsigned64_or_null("amount_b_text").alias("amount_b"),
        )

    return cols("orca", orca_pool_runs(orca_pools)).unionByName(cols("raydium", raydium_pool_runs(raydium_pools)))


def cross_exchange_depth(orca_pools: DataFrame, raydium_pools: DataFrame, mints: DataFrame) -> DataFrame:
    """Per searched mint and clock hour, stored liquidity and the mint's vault balances summed over both exchanges' pools.

    The exchanges run hourly at slightly different times; of several runs of
    one in an hour the last counts. Values that are no integer text are
    skipped, and a sum of nothing is null. Liquidity of 10^38 or more fails
    the job.
    """

    def cols(dex: str, df: DataFrame) -> DataFrame:
        a, b = (F.struct(F.col(f"mint_{s}").alias("mint"), unsigned64_or_null(f"amount_{s}_text").alias("balance")) for s in "ab")
        rows = df.where("extraction_timestamp is not null").select(
            "extraction_timestamp", dump_hour("extraction_timestamp").alias("run_hour"), integer_text("liquidity_text").alias("liquidity"),
            F.when(F.col("mint_a") == F.col("mint_b"), F.array(a)).otherwise(F.array(a, b)).alias("sides"),
        )
        last = rows.groupBy("run_hour").agg(F.max("extraction_timestamp").alias("extraction_timestamp"))
        return rows.join(last, ["run_hour", "extraction_timestamp"]).select(F.lit(dex).alias("dex"), "run_hour", "liquidity", F.explode("sides").alias("side"))

    searched = mints.select(F.regexp_replace("mint", r"^\s+|\s+$", "").alias("mint")).distinct()
    both = cols("orca", orca_pool_runs(orca_pools)).unionByName(cols("raydium", raydium_pool_runs(raydium_pools)))
    held = both.select("dex", "run_hour", "liquidity", "side.mint", "side.balance").join(searched, "mint")
    sums = [
        F.sum(F.when(F.col("dex") == dex, F.col(c)) if dex else F.col(c)).cast("decimal(38,0)").alias(f"{dex}_{c}" if dex else c)
        for c in ("liquidity", "balance") for dex in ("", "orca", "raydium")
    ]
    return held.groupBy("mint", "run_hour").agg(F.count("*").alias("pools"), *sums)


TWO_64 = float(2**64)


def pool_price_history(orca_pools: DataFrame, raydium_pools: DataFrame) -> DataFrame:
    """Price of token A in token B for every pool and run of both exchanges.

    ``price_raw`` is (sqrt_price / 2^64)^2, base units of B per base unit of
    A. ``price`` scales it by 10^(decimals A - decimals B) where the mint
    decimals are known (Raydium pool state carries them); otherwise null.
    One row per pool and run, with the same repeat rules as the other
    per-run views.
    """
    orca = pick_one(
        orca_pools.select(
            F.col("whirlpool.pubkey").alias("pool_address"),
            run_time("extraction_timestamp").alias("extraction_timestamp"),
            F.col("whirlpool.token").alias("token"),
            F.col("whirlpool.sqrt_price").alias("sqrt_text"),
            F.col("whirlpool.tick_current_index").alias("tick"),
        ),
        ["pool_address", "extraction_timestamp"],
        [F.struct(F.col("token").isNull(), F.col("token"))],
    ).select(
        F.lit("orca").alias("dex"), "pool_address", "extraction_timestamp", "tick",
        decimal_or_null("sqrt_text").alias("sqrt_price"), F.lit(None).cast("int").alias("d0"), F.lit(None).cast("int").alias("d1"),
    )
    ray_runs = raydium_pools.select(
        F.col("pool.address").alias("pool_address"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
        run_time("timestamp").alias("fetched"),
        F.col("pool.parsed.data.sqrtPriceX64").alias("sqrt_text"),
        F.col("currentTick").alias("tick"),
        F.col("pool.parsed.data.mintDecimals0").alias("d0"),
        F.col("pool.parsed.data.mintDecimals1").alias("d1"),
    )
    ray = pick_one(
        ray_runs,
        ["pool_address", "extraction_timestamp"],
        [F.struct(F.col("fetched").isNull(), newest_first(F.col("fetched")))],
    ).select(
        F.lit("raydium").alias("dex"), "pool_address", "extraction_timestamp", "tick",
        decimal_or_null("sqrt_text").alias("sqrt_price"), "d0", "d1",
    )
    both = orca.unionByName(ray)
    ratio = F.col("sqrt_price").cast("double") / F.lit(TWO_64)
    raw = ratio * ratio
    return both.select(
        "dex",
        "pool_address",
        "extraction_timestamp",
        F.col("tick").alias("tick_current_index"),
        "sqrt_price",
        raw.alias("price_raw"),
        (raw * F.pow(F.lit(10.0), (F.col("d0") - F.col("d1")).cast("double"))).alias("price"),
    )
