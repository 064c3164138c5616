"""Account byte layouts, kept as data.

Each account starts with an 8-byte type tag: the first 8 bytes of
sha256("account:" + type name). Fields follow from byte 8, little-endian,
with 32-byte public keys. A layout is a list of ``(name, kind)``; kinds are

* ``key`` (32 bytes, base58 text), ``u8``, ``u16``, ``i32``, ``bool``,
* ``u64`` (decimal text), ``u64:long`` (bigint), ``u128``, ``i128`` (decimal text),
* ``u8[n]`` / ``u64[n]`` (arrays), ``skip:n`` (unread bytes),
* ``Repeat(n, layout)`` (an array of n structs),
* ``Slots(n, layout)`` (an array of n structs decoded with ``transform``,
  for long repeated records such as tick slots).

A correction to a layout is a one-line change here.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

SIZES = {"key": 32, "u8": 1, "bool": 1, "u16": 2, "i32": 4, "u64": 8, "u64:long": 8, "u128": 16, "i128": 16}


@dataclass(frozen=True)
class Repeat:
    count: int
    layout: tuple


@dataclass(frozen=True)
class Slots:
    count: int
    layout: tuple


def size_of(kind) -> int:
    if isinstance(kind, (Repeat, Slots)):
        return kind.count * layout_size(kind.layout)
    if kind.startswith("skip:"):
        return int(kind[5:])
    if "[" in kind:
        base, n = kind[:-1].split("[")
        return SIZES[base] * int(n)
    return SIZES[kind]


def layout_size(layout) -> int:
    return sum(size_of(k) for _, k in layout)


def type_tag(name: str) -> str:
    """Upper-case hex of the 8-byte account type tag."""
    return hashlib.sha256(f"account:{name}".encode()).hexdigest()[:16].upper()


# Orca Whirlpool program ---------------------------------------------------

WHIRLPOOL = (
    ("whirlpools_config", "key"),
    ("whirlpool_bump", "u8[1]"),
    ("tick_spacing", "u16"),
    ("tick_spacing_seed", "u8[2]"),
    ("fee_rate", "u16"),
    ("protocol_fee_rate", "u16"),
    ("liquidity", "u128"),
    ("sqrt_price", "u128"),
    ("tick_current_index", "i32"),
    ("protocol_fee_owed_a", "u64"),
    ("protocol_fee_owed_b", "u64"),
    ("token_mint_a", "key"),
    ("token_vault_a", "key"),
    ("fee_growth_global_a", "u128"),
    ("token_mint_b", "key"),
    ("token_vault_b", "key"),
    ("fee_growth_global_b", "u128"),
    ("reward_last_updated_timestamp", "u64:long"),
    ("reward_infos", Repeat(3, (
        ("mint", "key"),
        ("vault", "key"),
        ("authority", "key"),
        ("emissions_per_second_x64", "u128"),
        ("growth_global_x64", "u128"),
    ))),
)

ORCA_POSITION = (
    ("whirlpool", "key"),
    ("position_mint", "key"),
    ("liquidity", "u128"),
    ("tick_lower_index", "i32"),
    ("tick_upper_index", "i32"),
    ("fee_growth_ckpt_a", "u128"),
    ("fee_owed_a", "u64"),
    ("fee_growth_ckpt_b", "u128"),
    ("fee_owed_b", "u64"),
    ("reward_infos", Repeat(3, (("growth_inside_checkpoint", "u128"), ("amount_owed", "u64")))),
)

ORCA_TICK = (
    ("initialized", "bool"),
    ("liquidity_net", "i128"),
    ("liquidity_gross", "u128"),
    ("fee_growth_outside_a", "u128"),
    ("fee_growth_outside_b", "u128"),
    ("reward_growths_outside", "u128[3]"),
)

ORCA_TICK_ARRAY = (
    ("start_tick_index", "i32"),
    ("ticks", Slots(88, ORCA_TICK)),
    ("whirlpool", "key"),
)

# Raydium concentrated-liquidity program -----------------------------------

RAYDIUM_REWARD = (
    ("rewardState", "u8"),
    ("openTime", "u64"),
    ("endTime", "u64"),
    ("lastUpdateTime", "u64"),
    ("emissionsPerSecondX64", "u128"),
    ("rewardTotalEmissioned", "u64"),
    ("rewardClaimed", "u64"),
    ("tokenMint", "key"),
    ("tokenVault", "key"),
    ("authority", "key"),
    ("rewardGrowthGlobalX64", "u128"),
)

POOL_STATE = (
    ("bump", "u8[1]"),
    ("ammConfig", "key"),
    ("owner", "key"),
    ("tokenMint0", "key"),
    ("tokenMint1", "key"),
    ("tokenVault0", "key"),
    ("tokenVault1", "key"),
    ("observationKey", "key"),
    ("mintDecimals0", "u8"),
    ("mintDecimals1", "u8"),
    ("tickSpacing", "u16"),
    ("liquidity", "u128"),
    ("sqrtPriceX64", "u128"),
    ("tickCurrent", "i32"),
    ("padding3", "u16"),
    ("padding4", "u16"),
    ("feeGrowthGlobal0X64", "u128"),
    ("feeGrowthGlobal1X64", "u128"),
    ("protocolFeesToken0", "u64"),
    ("protocolFeesToken1", "u64"),
    ("swapInAmountToken0", "u128"),
    ("swapOutAmountToken1", "u128"),
    ("swapInAmountToken1", "u128"),
    ("swapOutAmountToken0", "u128"),
    ("status", "u8"),
    ("padding", "u8[7]"),
    ("rewardInfos", Repeat(3, RAYDIUM_REWARD)),
    ("tickArrayBitmap", "u64[16]"),
    ("totalFeesToken0", "u64"),
    ("totalFeesClaimedToken0", "u64"),
    ("totalFeesToken1", "u64"),
    ("totalFeesClaimedToken1", "u64"),
    ("fundFeesToken0", "u64"),
    ("fundFeesToken1", "u64"),
    ("openTime", "u64"),
    ("recentEpoch", "u64"),
    ("padding1", "u64[24]"),
    ("padding2", "u64[32]"),
)

PERSONAL_POSITION = (
    ("_bump", "skip:1"),
    ("nftMint", "key"),
    ("poolId", "key"),
    ("tickLowerIndex", "i32"),
    ("tickUpperIndex", "i32"),
    ("liquidity", "u128"),
    ("feeGrowthInside0LastX64", "u128"),
    ("feeGrowthInside1LastX64", "u128"),
    ("tokenFeesOwed0", "u64"),
    ("tokenFeesOwed1", "u64"),
    ("rewardInfos", Repeat(3, (("growthInsideLastX64", "u128"), ("rewardAmountOwed", "u64")))),
    ("_tail", "skip:64"),
)

PROTOCOL_POSITION = (
    ("_bump", "skip:1"),
    ("poolId", "key"),
    ("tickLowerIndex", "i32"),
    ("tickUpperIndex", "i32"),
    ("liquidity", "u128"),
    ("feeGrowthInside0LastX64", "u128"),
    ("feeGrowthInside1LastX64", "u128"),
    ("tokenFeesOwed0", "u64"),
    ("tokenFeesOwed1", "u64"),
    ("rewardGrowthInside", "u128[3]"),
    ("_tail", "skip:64"),
)

RAYDIUM_TICK = (
    ("tick", "i32"),
    ("liquidityNet", "i128"),
    ("liquidityGross", "u128"),
    ("feeGrowthOutside0X64", "u128"),
    ("feeGrowthOutside1X64", "u128"),
    ("rewardGrowthsOutsideX64", "u128[3]"),
    ("_tail", "skip:52"),
)

TICK_ARRAY_STATE = (
    ("poolId", "key"),
    ("startTickIndex", "i32"),
    ("ticks", Slots(60, RAYDIUM_TICK)),
    ("_tail", "skip:116"),
)

BITMAP_EXTENSION = (
    ("poolId", "key"),
    ("positiveTickArrayBitmap", Repeat(14, (("w", "u64[8]"),))),
    ("negativeTickArrayBitmap", Repeat(14, (("w", "u64[8]"),))),
)

# Account types per exchange: type name -> (layout, byte length).
ACCOUNT_TYPES = {
    "orca": {
        "Whirlpool": (WHIRLPOOL, 653),
        "Position": (ORCA_POSITION, 216),
        "TickArray": (ORCA_TICK_ARRAY, 9988),
    },
    "raydium": {
        "PoolState": (POOL_STATE, 1544),
        "PersonalPositionState": (PERSONAL_POSITION, 281),
        "ProtocolPositionState": (PROTOCOL_POSITION, 225),
        "TickArrayState": (TICK_ARRAY_STATE, 10240),
        "TickArrayBitmapExtension": (BITMAP_EXTENSION, 1832),
    },
}

# Program names recorded on decoded envelopes.
PROGRAM_NAMES = {"orca": "whirlpool", "raydium": "raydium_amm_v3"}

# Program ids of the account dumps read by default; pass others to the
# selection functions for a different cluster.
PROGRAM_IDS = {
    "orca": "wHrLp7vQmT3nKd9aZcXe5FjG2sUoP8yRb4NiVhA6kEt",
    "raydium": "CLmm5RdYx8JtQwP2gKz9VnB3aHcE7uLfS4oMiD6eTrW",
}


def check_layouts() -> None:
    """Every layout fills its account exactly (tag included)."""
    for dex, types in ACCOUNT_TYPES.items():
        for name, (layout, size) in types.items():
            got = 8 + layout_size(layout)
            if got != size:
                raise AssertionError(f"{dex} {name}: layout covers {got} bytes, account has {size}")


check_layouts()
