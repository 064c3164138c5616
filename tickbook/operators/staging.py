"""Staging models: typed, flattened views over the raw tables (all runs).

Each function maps one raw table to its staging shape. They are lazy
projections and unnests; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_or_null, double_or_null, long_or_null
from tickbook.functions.times import run_time
from tickbook.sources.schemas import RAYDIUM_TICK_ARRAYS_MAP

ORCA_POOL_COLUMNS = [
    "pool_address", "pool_token", "whirlpool_bump", "whirlpools_config", "token_mint_a", "token_mint_b",
    "token_vault_a", "token_vault_b", "token_a_amount", "token_b_amount", "tick_spacing", "tick_spacing_seed",
    "sqrt_price", "liquidity", "tick_current_index", "fee_rate", "protocol_fee_rate", "fee_growth_global_a",
    "fee_growth_global_b", "protocol_fee_owed_a", "protocol_fee_owed_b", "reward_infos",
    "reward_last_updated_timestamp", "extraction_timestamp",
]


def stg_orca_pools(raw: DataFrame) -> DataFrame:
    """Flatten Orca pool rows into 24 typed columns; all runs, repeats kept."""
    def w(f: str):
        return F.col(f"whirlpool.{f}")

    return raw.select(
        w("pubkey").alias("pool_address"),
        w("token").alias("pool_token"),
        w("whirlpool_bump").alias("whirlpool_bump"),
        w("whirlpools_config").alias("whirlpools_config"),
        w("token_mint_a").alias("token_mint_a"),
        w("token_mint_b").alias("token_mint_b"),
        w("token_vault_a").alias("token_vault_a"),
        w("token_vault_b").alias("token_vault_b"),
        long_or_null("token_vault_a_amount.amount").alias("token_a_amount"),
        long_or_null("token_vault_b_amount.amount").alias("token_b_amount"),
        w("tick_spacing").alias("tick_spacing"),
        w("tick_spacing_seed").alias("tick_spacing_seed"),
        decimal_or_null(w("sqrt_price")).alias("sqrt_price"),
        decimal_or_null(w("liquidity")).alias("liquidity"),
        w("tick_current_index").alias("tick_current_index"),
        w("fee_rate").alias("fee_rate"),
        w("protocol_fee_rate").alias("protocol_fee_rate"),
        w("fee_growth_global_a").alias("fee_growth_global_a"),
        w("fee_growth_global_b").alias("fee_growth_global_b"),
        decimal_or_null(w("protocol_fee_owed_a"), 20).alias("protocol_fee_owed_a"),
        decimal_or_null(w("protocol_fee_owed_b"), 20).alias("protocol_fee_owed_b"),
        w("reward_infos").alias("reward_infos"),
        w("reward_last_updated_timestamp").alias("reward_last_updated_timestamp"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
    )


def stg_orca_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick array per pool and run; empty lists give nothing."""
    return raw.select(
        "pool", F.explode("tick_arrays").alias("a"), run_time("extraction_timestamp").alias("extraction_timestamp")
    ).select(
        "pool",
        F.col("a.pubkey").alias("tick_array_address"),
        F.col("a.start_tick_index").alias("startindex"),
        F.col("a.ticks").alias("ticks"),
        F.col("a.whirlpool").alias("whirlpool"),
        "extraction_timestamp",
    )


def stg_orca_positions(raw: DataFrame) -> DataFrame:
    """The eleven staging columns of Orca positions, uncast; the pool key is not carried."""
    return raw.select(
        "pubkey", "position_mint", "liquidity", "tick_lower_index", "tick_upper_index",
        "fee_growth_ckpt_a", "fee_growth_ckpt_b", "fee_owed_a", "fee_owed_b", "reward_infos",
        "extraction_timestamp",
    )


_RAYDIUM_REWARD_FIELDS = [
    "rewardState", "openTime", "endTime", "lastUpdateTime", "emissionsPerSecondX64", "rewardTotalEmissioned",
    "rewardClaimed", "tokenMint", "tokenVault", "authority", "rewardGrowthGlobalX64",
]


def reward_maps(rewards) -> F.Column:
    """Each Raydium reward struct as a map from field name to its value as text."""
    return F.transform(
        rewards,
        lambda r: F.create_map(*[x for f in _RAYDIUM_REWARD_FIELDS for x in (F.lit(f), r[f].cast("string"))]),
    )


def _raydium_pool_columns(with_staging_extras: bool) -> list:
    def d(f: str):
        return F.col(f"pool.parsed.data.{f}")

    cols = [F.col("pool.address").alias("pool_address"), F.col("pool.program").alias("program")]
    if with_staging_extras:
        cols += [
            F.col("pool.space").cast("string").alias("space"),
            d("bump").alias("bump"),
            d("ammConfig").alias("amm_config"),
        ]
    cols += [
        d("owner").alias("owner"),
        d("observationKey").alias("observation_key"),
        d("openTime").alias("open_time"),
        d("status").cast("bigint").alias("status"),
        d("tokenMint0").alias("token_mint_0"),
        d("tokenMint1").alias("token_mint_1"),
        d("tokenVault0").alias("token_vault_0"),
        d("tokenVault1").alias("token_vault_1"),
        d("mintDecimals0").alias("mint_decimals_0"),
        d("mintDecimals1").alias("mint_decimals_1"),
        double_or_null("tokenVault0.amount").alias("token_vault_0_amount"),
        double_or_null("tokenVault1.amount").alias("token_vault_1_amount"),
        long_or_null("tokenVault0.balance").alias("token_vault_0_balance"),
        long_or_null("tokenVault1.balance").alias("token_vault_1_balance"),
        decimal_or_null(d("swapInAmountToken0")).alias("swap_in_amount_token_0"),
        decimal_or_null(d("swapInAmountToken1")).alias("swap_in_amount_token_1"),
        decimal_or_null(d("swapOutAmountToken0")).alias("swap_out_amount_token_0"),
        decimal_or_null(d("swapOutAmountToken1")).alias("swap_out_amount_token_1"),
        d("feeGrowthGlobal0X64").alias("fee_growth_global_0_x64"),
        d("feeGrowthGlobal1X64").alias("fee_growth_global_1_x64"),
        decimal_or_null(d("fundFeesToken0"), 20).alias("fund_fees_token_0"),
        decimal_or_null(d("fundFeesToken1"), 20).alias("fund_fees_token_1"),
        decimal_or_null(d("protocolFeesToken0"), 20).alias("protocol_fees_token_0"),
        decimal_or_null(d("protocolFeesToken1"), 20).alias("protocol_fees_token_1"),
        decimal_or_null(d("totalFeesToken0"), 20).alias("total_fees_token_0"),
        decimal_or_null(d("totalFeesToken1"), 20).alias("total_fees_token_1"),
        decimal_or_null(d("totalFeesClaimedToken0"), 20).alias("total_fees_claimed_token_0"),
        decimal_or_null(d("totalFeesClaimedToken1"), 20).alias("total_fees_claimed_token_1"),
        decimal_or_null(d("liquidity")).alias("liquidity"),
        decimal_or_null(d("sqrtPriceX64")).alias("sqrt_price_x64"),
        d("tickCurrent").alias("tick_current"),
        d("tickSpacing").alias("tick_spacing"),
    ]
    if with_staging_extras:
        cols += [
            d("padding").alias("padding"),
            d("padding1").alias("padding_1"),
            d("padding2").alias("padding_2"),
            d("padding3").alias("padding_3"),
            d("padding4").alias("padding_4"),
            d("recentEpoch").alias("recent_epoch"),
        ]
    cols += [
        reward_maps(d("rewardInfos")).alias("reward_infos"),
        d("tickArrayBitmap").alias("tick_array_bitmap"),
        F.col("pool.parsed.name").alias("pool_name"),
        F.col("pool.parsed.type").alias("pool_type"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
    ]
    return cols


def stg_raydium_pools(raw: DataFrame) -> DataFrame:
    """Flatten Raydium pool rows into 48 typed snake_case columns; all runs, repeats kept."""
    return raw.select(*_raydium_pool_columns(True))


def raydium_metadata_columns(df: DataFrame) -> DataFrame:
    """The 39 published Raydium metadata columns, from a raw pools frame."""
    return df.select(*_raydium_pool_columns(False))


def parse_tick_arrays(text_col: str = "tickArrays", schema: str = RAYDIUM_TICK_ARRAYS_MAP) -> F.Column:
    """The Raydium tick-array JSON object as a typed map (address -> envelope)."""
    return F.from_json(F.col(text_col), " ".join(schema.split()))


def raydium_tick_envelopes(raw: DataFrame, schema: str = RAYDIUM_TICK_ARRAYS_MAP) -> DataFrame:
    """One row per tick-array envelope of every Raydium ticks row: ``e`` and ``extraction_timestamp`` (time).

    Pass a narrower ``schema`` when only some fields are needed: the parser
    then skips the others instead of building them.
    """
    return raw.select(
        F.explode(F.map_values(parse_tick_arrays(schema=schema))).alias("e"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
    )


def stg_raydium_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick array of the JSON object; the map key and outer pool are dropped."""
    return raydium_tick_envelopes(raw).select(
        F.col("e.address").alias("address"),
        F.to_json("e.parsed").alias("parsed"),
        F.col("e.parsed.type").alias("type"),
        F.col("e.parsed.name").alias("name"),
        F.col("e.parsed.data.poolId").alias("poolId"),
        F.col("e.parsed.data.startTickIndex").alias("startTickIndex"),
        F.col("e.parsed.data.ticks").alias("ticks"),
        "extraction_timestamp",
    )


def stg_raydium_protocol_positions(raw: DataFrame) -> DataFrame:
    """The ten protocol-position columns, unchanged."""
    return raw.select(
        "poolId", "tickLowerIndex", "tickUpperIndex", "liquidity", "feeGrowthInside0LastX64",
        "feeGrowthInside1LastX64", "tokenFeesOwed0", "tokenFeesOwed1", "rewardGrowthInside", "extraction_timestamp",
    )


def stg_raydium_personal_positions(raw: DataFrame) -> DataFrame:
    """The eleven personal-position columns, unchanged."""
    return raw.select(
        "nftMint", "poolId", "tickLowerIndex", "tickUpperIndex", "liquidity", "feeGrowthInside0LastX64",
        "feeGrowthInside1LastX64", "tokenFeesOwed0", "tokenFeesOwed1", "rewardInfos", "extraction_timestamp",
    )
