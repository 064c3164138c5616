"""Snapshot assembly from account dumps: joins and nesting.

A live reader looks up each pool's vaults, extension and tick arrays one
call at a time. Here every lookup is an equi-join keyed by dump (the clock
hour of the read) and key bytes, and each pool's arrays are gathered with
one grouped aggregation. Expensive slot decoding runs only on arrays whose
pool survived discovery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions import binary as B
from tickbook.functions.base58 import b58encode, b58encode_array
from tickbook.functions.times import dump_hour, newest_first
from tickbook.operators import accounts as acc
from tickbook.operators import decode
from tickbook.operators.bitmap import TICKS_PER_ARRAY, CENTER_BIT, set_bits
from tickbook.operators.common import pick_one

ORCA_VAULT_FIELDS = ["mint", "owner", "amount", "delegate", "is_native", "delegated_amount", "close_authority"]


def _none_is_null(c: Column) -> Column:
    return F.when(c == "None", F.lit(None).cast("string")).otherwise(c)


def token_accounts_by_dump(token_accounts: DataFrame) -> DataFrame:
    """One token-account read per (address, dump): the latest read of the hour."""
    rows = token_accounts.withColumn("extraction_hour", dump_hour("extraction_timestamp"))
    return pick_one(rows, ["address", "extraction_hour"], [newest_first(F.col("extraction_timestamp"))])


def discovered_pool_reads(accounts: DataFrame, mints: DataFrame, dex: str, programs: dict | None = None) -> DataFrame:
    """Discovered pools with their account bytes: one read per (pool, dump), the latest of the hour."""
    disc = acc.discover_orca_pools(accounts, mints, programs) if dex == "orca" else acc.discover_raydium_pools(accounts, mints, programs)
    size = 653 if dex == "orca" else 1544
    reads = (
        acc._dex_accounts(accounts, dex, programs)
        .where(F.length("data") == size)
        .dropDuplicates(["address", "extraction_timestamp"])
    )
    joined = disc.join(
        reads.withColumnRenamed("address", "pool_address"), ["pool_address", "extraction_timestamp"], "inner"
    ).withColumn("extraction_hour", dump_hour("extraction_timestamp"))
    return pick_one(
        joined.select("pool_address", "extraction_hour", "extraction_timestamp", "token", "data"),
        ["pool_address", "extraction_hour"],
        [newest_first(F.col("extraction_timestamp"))],
    )


def _with_vault_addresses(pools: DataFrame, offsets) -> DataFrame:
    keys = F.array(*[F.substring("data", o + 1, 32) for o in offsets])
    return pools.withColumn("_vaults", b58encode_array(keys)).withColumn("_vault0", F.col("_vaults")[0]).withColumn(
        "_vault1", F.col("_vaults")[1]
    )


def _attach(pools: DataFrame, token_accounts: DataFrame, make_struct, names: tuple[str, str]) -> DataFrame:
    ta = token_accounts_by_dump(token_accounts)
    out = pools
    for i, name in enumerate(names):
        side = ta.select(
            F.col("address").alias(f"_a{i}"),
            F.col("extraction_hour").alias(f"_h{i}"),
            make_struct(ta).alias(name),
        )
        out = out.join(side, (out[f"_vault{i}"] == side[f"_a{i}"]) & (out["extraction_hour"] == side[f"_h{i}"]), "inner").drop(
            f"_a{i}", f"_h{i}"
        )
    return out


def attach_orca_vaults(accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> DataFrame:
    """Both vault token accounts of every discovered Orca pool per dump; pools missing a vault are dropped."""
    pools = _with_vault_addresses(discovered_pool_reads(accounts, mints, "orca", programs), acc.ORCA_VAULT_OFFSETS)

    def vault(ta: DataFrame) -> Column:
        return F.struct(
            *[
                (_none_is_null(ta[f]) if f != "is_native" else ta[f]).alias(f)
                for f in ORCA_VAULT_FIELDS
            ]
        )

    out = _attach(pools, token_accounts, vault, ("token_vault_a_amount", "token_vault_b_amount"))
    return out.select(
        "pool_address", "extraction_hour", "extraction_timestamp", "token", "data", "token_vault_a_amount", "token_vault_b_amount"
    )


def attach_raydium_vaults(accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> DataFrame:
    """Both vaults of every discovered Raydium pool per dump: base-unit balance and whole-token amount."""
    pools = _with_vault_addresses(discovered_pool_reads(accounts, mints, "raydium", programs), acc.RAYDIUM_VAULT_OFFSETS)

    def vault(ta: DataFrame) -> Column:
        return F.struct(
            ta["address"].alias("address"),
            ta["amount"].alias("balance"),
            ta["decimals"].alias("decimals"),
            ta["ui_amount_string"].alias("amount"),
        )

    out = _attach(pools, token_accounts, vault, ("tokenVault0", "tokenVault1"))
    return out.select("pool_address", "extraction_hour", "extraction_timestamp", "token", "data", "tokenVault0", "tokenVault1")


def attach_bitmap_extension(accounts: DataFrame, programs: dict | None = None) -> DataFrame:
    """Each Raydium PoolState read per dump with the address of its bitmap extension, or null."""
    pools = acc.accounts_of_type(accounts, "raydium", "PoolState", programs).select(
        F.col("address").alias("pool_address"), dump_hour("extraction_timestamp").alias("extraction_hour")
    ).distinct()
    ext = acc.accounts_of_type(accounts, "raydium", "TickArrayBitmapExtension", programs).select(
        F.col("address").alias("extension_address"),
        dump_hour("extraction_timestamp").alias("extraction_hour"),
        F.substring("data", 9, 32).alias("_pool_key"),
    )
    ext = (
        ext.groupBy("_pool_key", "extraction_hour")
        .agg(F.min("extension_address").alias("extension_address"))
        .withColumn("pool_address", b58encode(F.col("_pool_key")))
    )
    return pools.join(ext.select("pool_address", "extraction_hour", "extension_address"), ["pool_address", "extraction_hour"], "left")


def _arrays_of_pools(accounts: DataFrame, pools: DataFrame, dex: str, type_name: str, programs: dict | None) -> DataFrame:
    """Array accounts whose pool key is one of ``pools`` (``pool_address, extraction_hour``) in the same dump."""
    off = acc.POOL_KEY_OFFSET[(dex, type_name)]
    wanted = pools.select("extraction_hour", "pool_address", acc.key_hex_of(F.col("pool_address")).alias("_pool_hex"))
    arrays = acc.reads_of_type(accounts, dex, type_name, programs).select(
        "address",
        dump_hour("extraction_timestamp").alias("extraction_hour"),
        "extraction_timestamp",
        F.hex(F.substring("data", off + 1, 32)).alias("_pool_hex"),
        "data",
    )
    # Arrays of other pools are dropped before any array's bytes are shuffled.
    found = arrays.join(acc.bounded_broadcast(wanted), ["extraction_hour", "_pool_hex"], "inner").drop("_pool_hex")
    return pick_one(found, ["address", "extraction_hour"], [newest_first(F.col("extraction_timestamp"))])


def nest_orca_tick_arrays(accounts: DataFrame, pools: DataFrame, programs: dict | None = None) -> DataFrame:
    """Per pool and dump: its decoded tick arrays sorted by start, and a parallel list of their slots.

    ``pools`` holds ``pool_address, extraction_hour``. Pools without arrays get empty lists.
    """
    arrays = _arrays_of_pools(accounts, pools, "orca", "TickArray", programs)
    decoded = decode.decode_orca_tick_arrays(arrays, extra=["extraction_hour", "pool_address"])
    nested = decoded.groupBy("pool_address", "extraction_hour").agg(
        F.array_sort(F.collect_list(F.struct("start_tick_index", "pubkey", "whirlpool", "ticks"))).alias("_arrays")
    )
    out = pools.select("pool_address", "extraction_hour").join(nested, ["pool_address", "extraction_hour"], "left")
    arr = F.coalesce(F.col("_arrays"), F.array().cast(nested.schema["_arrays"].dataType))
    return out.select(
        F.col("pool_address").alias("pool"),
        "extraction_hour",
        F.transform(arr, lambda a: F.struct(a["pubkey"].alias("pubkey"), a["start_tick_index"].alias("start_tick_index"), a["whirlpool"].alias("whirlpool"))).alias("tick_arrays"),
        F.transform(arr, lambda a: a["ticks"]).alias("ticks"),
    )


def raydium_named_starts(pool_reads: DataFrame) -> DataFrame:
    """Array starts named by each decoded Raydium pool's bitmap: ``pool_address, extraction_hour, startTickIndex``."""
    words = F.array(*[B.u64_text("data", 904 + 8 * j) for j in range(16)])
    spacing = B.u16("data", 235)
    bits = pool_reads.select("pool_address", "extraction_hour", spacing.alias("_sp"), F.explode(set_bits(words)).alias("_bit"))
    return bits.select(
        "pool_address", "extraction_hour", ((F.col("_bit") - CENTER_BIT) * TICKS_PER_ARRAY * F.col("_sp")).cast("int").alias("startTickIndex")
    ).distinct()


def nest_raydium_tick_arrays(accounts: DataFrame, pool_reads: DataFrame, programs: dict | None = None) -> DataFrame:
    """Per pool and dump: the bitmap-named tick arrays present in the dump, keyed by array address."""
    pools = pool_reads.select("pool_address", "extraction_hour")
    arrays = _arrays_of_pools(accounts, pools, "raydium", "TickArrayState", programs)
    arrays = arrays.withColumn("startTickIndex", B.i32("data", 40))
    named = arrays.join(raydium_named_starts(pool_reads), ["pool_address", "extraction_hour", "startTickIndex"], "left_semi")
    entries = named.groupBy("pool_address", "extraction_hour").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("address"),
                    F.struct(F.col("address").alias("address"), F.col("pool_address").alias("poolId"), F.col("startTickIndex")),
                )
            )
        ).alias("_map")
    )
    out = pools.join(entries, ["pool_address", "extraction_hour"], "left")
    empty = F.create_map().cast(entries.schema["_map"].dataType)
    return out.select(F.col("pool_address").alias("pool"), "extraction_hour", F.coalesce("_map", empty).alias("tick_arrays"))
