"""Declared schemas of the seven raw snapshot tables and the account inputs.

Raw tables hold JSON as the snapshot jobs write it: wide integers and run
times are text. Schemas are always declared, never inferred; inference
would, for example, turn an address-keyed object into one column per
address.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ORCA_VAULT = (
    "STRUCT<mint: STRING, owner: STRING, amount: STRING, delegate: STRING, "
    "is_native: BOOLEAN, delegated_amount: STRING, close_authority: STRING>"
)

ORCA_POOLS_RAW = f"""
whirlpool STRUCT<
  pubkey: STRING, token: STRING, whirlpools_config: STRING, whirlpool_bump: ARRAY<INT>,
  tick_spacing: INT, tick_spacing_seed: ARRAY<INT>, fee_rate: INT, protocol_fee_rate: INT,
  liquidity: STRING, sqrt_price: STRING, tick_current_index: INT,
  protocol_fee_owed_a: STRING, protocol_fee_owed_b: STRING,
  token_mint_a: STRING, token_vault_a: STRING, fee_growth_global_a: STRING,
  token_mint_b: STRING, token_vault_b: STRING, fee_growth_global_b: STRING,
  reward_last_updated_timestamp: BIGINT,
  reward_infos: ARRAY<STRUCT<mint: STRING, vault: STRING, authority: STRING,
    emissions_per_second_x64: STRING, growth_global_x64: STRING>>>,
token_vault_a_amount {_ORCA_VAULT},
token_vault_b_amount {_ORCA_VAULT},
extraction_timestamp STRING
"""

ORCA_TICK_SLOT = (
    "STRUCT<initialized: BOOLEAN, liquidity_net: STRING, liquidity_gross: STRING, "
    "fee_growth_outside_a: STRING, fee_growth_outside_b: STRING, reward_growths_outside: ARRAY<STRING>>"
)

ORCA_TICKS_RAW = f"""
pool STRING,
tick_arrays ARRAY<STRUCT<pubkey: STRING, start_tick_index: INT,
  ticks: ARRAY<{ORCA_TICK_SLOT}>, whirlpool: STRING>>,
extraction_timestamp STRING
"""

ORCA_POSITIONS_RAW = """
pubkey STRING, whirlpool STRING, position_mint STRING, liquidity STRING,
tick_lower_index INT, tick_upper_index INT,
fee_growth_ckpt_a STRING, fee_owed_a STRING, fee_growth_ckpt_b STRING, fee_owed_b STRING,
reward_infos ARRAY<STRUCT<growth_inside_checkpoint: STRING, amount_owed: STRING>>,
extraction_timestamp STRING
"""

RAYDIUM_REWARD_INFO = (
    "STRUCT<rewardState: INT, openTime: STRING, endTime: STRING, lastUpdateTime: STRING, "
    "emissionsPerSecondX64: STRING, rewardTotalEmissioned: STRING, rewardClaimed: STRING, "
    "tokenMint: STRING, tokenVault: STRING, authority: STRING, rewardGrowthGlobalX64: STRING>"
)

RAYDIUM_POOL_DATA = f"""STRUCT<
  bump: ARRAY<INT>, ammConfig: STRING, owner: STRING, tokenMint0: STRING, tokenMint1: STRING,
  tokenVault0: STRING, tokenVault1: STRING, observationKey: STRING,
  mintDecimals0: INT, mintDecimals1: INT, tickSpacing: INT, liquidity: STRING, sqrtPriceX64: STRING,
  tickCurrent: INT, padding3: INT, padding4: INT, feeGrowthGlobal0X64: STRING, feeGrowthGlobal1X64: STRING,
  protocolFeesToken0: STRING, protocolFeesToken1: STRING,
  swapInAmountToken0: STRING, swapOutAmountToken1: STRING, swapInAmountToken1: STRING, swapOutAmountToken0: STRING,
  status: INT, padding: ARRAY<INT>,
  rewardInfos: ARRAY<{RAYDIUM_REWARD_INFO}>,
  tickArrayBitmap: ARRAY<STRING>,
  totalFeesToken0: STRING, totalFeesClaimedToken0: STRING, totalFeesToken1: STRING, totalFeesClaimedToken1: STRING,
  fundFeesToken0: STRING, fundFeesToken1: STRING, openTime: STRING, recentEpoch: STRING,
  padding1: ARRAY<STRING>, padding2: ARRAY<STRING>>"""

RAYDIUM_EXTENSION = """STRUCT<address: STRING, parsed: STRUCT<name: STRING, data: STRUCT<poolId: STRING,
  positiveTickArrayBitmap: ARRAY<ARRAY<STRING>>, negativeTickArrayBitmap: ARRAY<ARRAY<STRING>>>, type: STRING>,
  program: STRING, space: INT, error: STRING>"""

RAYDIUM_VAULT = "STRUCT<address: STRING, balance: STRING, decimals: INT, amount: STRING>"

RAYDIUM_POOLS_RAW = f"""
timestamp STRING,
pool STRUCT<address: STRING, parsed: STRUCT<name: STRING, data: {RAYDIUM_POOL_DATA}, type: STRING>,
  program: STRING, space: INT>,
extension {RAYDIUM_EXTENSION},
currentTick INT, tickSpacing INT, currentArrayStart INT,
tokenVault0 {RAYDIUM_VAULT},
tokenVault1 {RAYDIUM_VAULT},
extraction_timestamp STRING
"""

RAYDIUM_TICK_SLOT = (
    "STRUCT<tick: INT, liquidityNet: STRING, liquidityGross: STRING, feeGrowthOutside0X64: STRING, "
    "feeGrowthOutside1X64: STRING, rewardGrowthsOutsideX64: ARRAY<STRING>, initialized: BOOLEAN>"
)

RAYDIUM_TICK_ARRAY_ENVELOPE = f"""STRUCT<address: STRING, parsed: STRUCT<name: STRING, data: STRUCT<
  poolId: STRING, startTickIndex: INT, ticks: ARRAY<{RAYDIUM_TICK_SLOT}>>, type: STRING>,
  program: STRING, space: INT>"""

# The tick-array object travels as JSON text: address -> envelope.
RAYDIUM_TICKS_RAW = """
pool STRING,
tickArrays STRING,
extraction_timestamp STRING
"""

RAYDIUM_TICK_ARRAYS_MAP = f"MAP<STRING, {RAYDIUM_TICK_ARRAY_ENVELOPE}>"

# Only the fields the liquidity models read; the JSON parser skips the rest.
RAYDIUM_TICK_SLOTS_MAP = """MAP<STRING, STRUCT<parsed: STRUCT<data: STRUCT<poolId: STRING, startTickIndex: INT,
  ticks: ARRAY<STRUCT<tick: INT, liquidityNet: STRING, liquidityGross: STRING, initialized: BOOLEAN>>>>>>"""

RAYDIUM_PROTOCOL_POSITIONS_RAW = """
poolId STRING, tickLowerIndex INT, tickUpperIndex INT, liquidity STRING,
feeGrowthInside0LastX64 STRING, feeGrowthInside1LastX64 STRING, tokenFeesOwed0 STRING, tokenFeesOwed1 STRING,
rewardGrowthInside ARRAY<STRING>, extraction_timestamp STRING
"""

RAYDIUM_PERSONAL_POSITIONS_RAW = """
nftMint STRING, poolId STRING, tickLowerIndex INT, tickUpperIndex INT, liquidity STRING,
feeGrowthInside0LastX64 STRING, feeGrowthInside1LastX64 STRING, tokenFeesOwed0 STRING, tokenFeesOwed1 STRING,
rewardInfos ARRAY<STRUCT<growthInsideLastX64: STRING, rewardAmountOwed: STRING>>, extraction_timestamp STRING
"""

ACCOUNTS = "address STRING, program_id STRING, data BINARY, extraction_timestamp TIMESTAMP_NTZ"

TOKEN_ACCOUNTS = """
address STRING, mint STRING, owner STRING, amount STRING, decimals INT, ui_amount_string STRING,
delegate STRING, is_native BOOLEAN, delegated_amount STRING, close_authority STRING,
extraction_timestamp TIMESTAMP_NTZ
"""

MINTS = "mint STRING"
CURSORS = "dex STRING, extraction_timestamp TIMESTAMP_NTZ"

RAW_TABLES = {
    "orca_pools_raw": ORCA_POOLS_RAW,
    "orca_ticks_raw": ORCA_TICKS_RAW,
    "orca_positions_raw": ORCA_POSITIONS_RAW,
    "raydium_pools_raw": RAYDIUM_POOLS_RAW,
    "raydium_ticks_raw": RAYDIUM_TICKS_RAW,
    "raydium_pools_positions_raw": RAYDIUM_PROTOCOL_POSITIONS_RAW,
    "raydium_personal_position_raw": RAYDIUM_PERSONAL_POSITIONS_RAW,
}

INPUT_TABLES = {
    **RAW_TABLES,
    "accounts": ACCOUNTS,
    "token_accounts": TOKEN_ACCOUNTS,
    "mints": MINTS,
    "cursors": CURSORS,
}


def schema_of(table: str) -> T.StructType:
    """The declared schema of a named table as a StructType."""
    return T._parse_datatype_string(" ".join(INPUT_TABLES[table].split()))

# Columns that ingestion adds to a raw table, so that a run can be chosen without reading its payload.
ADDED_AT_INGESTION = {"raydium_ticks_raw": "tick_array_count INT"}
