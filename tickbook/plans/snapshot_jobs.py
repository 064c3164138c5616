"""Snapshot jobs: account dumps to the seven raw tables, and on to the models.

The discovered pools of all dumps (small: one row per pool and dump) are
checkpointed once to the shared checkpoint folder, because the pool, tick
and position tables all start from them.

Each dump (the clock hour of the reads) is one run; every row of a run is
stamped with the hour as its extraction time. A pool whose lookups fail
(a vault missing from the dump) is left out: for Orca from all three
tables, for Raydium from the pool and tick tables while its positions stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions import binary as B
from tickbook.functions.times import dump_hour, format_run_time
from tickbook.operators import accounts as acc
from tickbook.operators import assembly, decode
from tickbook.operators.bitmap import array_start
from tickbook.operators.layouts import POOL_STATE, WHIRLPOOL
from tickbook.plans import models
from tickbook.session import checkpoint_root
from tickbook.sources.snapshot_files import SNAPSHOT_FOLDERS, write_snapshot



def _run_text() -> Column:
    return format_run_time(F.col("extraction_hour"))


def _positions_of(accounts: DataFrame, pools: DataFrame, dex: str, type_name: str, programs) -> DataFrame:
    """Position reads (one per address and dump) whose pool is in ``pools`` for the same dump."""
    off = acc.POOL_KEY_OFFSET[(dex, type_name)]
    reads = acc.accounts_of_type(accounts, dex, type_name, programs).withColumn("extraction_hour", dump_hour("extraction_timestamp"))
    reads = reads.withColumn("_pool_hex", F.hex(F.substring("data", off + 1, 32))).dropDuplicates(["address", "extraction_hour"])
    wanted = pools.select("extraction_hour", "token", acc.key_hex_of(F.col("pool_address")).alias("_pool_hex"))
    return reads.join(wanted, ["extraction_hour", "_pool_hex"], "inner").drop("_pool_hex")


def orca_snapshot(accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> dict[str, DataFrame]:
    """The three Orca raw tables for every dump, each with a ``_token`` column naming its snapshot file."""
    pools = assembly.attach_orca_vaults(accounts, token_accounts, mints, programs).checkpoint()
    decoded = decode.decode_orca_pools(
        pools.withColumnRenamed("pool_address", "address"),
        extra=["token", "extraction_hour", "token_vault_a_amount", "token_vault_b_amount"],
    )
    fields = [n for n, _ in WHIRLPOOL]
    pools_raw = decoded.select(
        F.struct(F.col("pubkey"), F.col("token"), *[F.col(n) for n in fields]).alias("whirlpool"),
        "token_vault_a_amount",
        "token_vault_b_amount",
        _run_text().alias("extraction_timestamp"),
        F.col("token").alias("_token"),
    )
    survivors = pools.select("pool_address", "extraction_hour", "token")
    nested = assembly.nest_orca_tick_arrays(accounts, survivors, programs)
    ticks_raw = nested.join(survivors.withColumnRenamed("pool_address", "pool"), ["pool", "extraction_hour"]).select(
        "pool",
        F.arrays_zip("tick_arrays", "ticks").alias("_z"),
        _run_text().alias("extraction_timestamp"),
        F.col("token").alias("_token"),
    ).select(
        "pool",
        F.transform(
            "_z",
            lambda z: F.struct(
                z["tick_arrays"]["pubkey"].alias("pubkey"),
                z["tick_arrays"]["start_tick_index"].alias("start_tick_index"),
                z["ticks"].alias("ticks"),
                z["tick_arrays"]["whirlpool"].alias("whirlpool"),
            ),
        ).alias("tick_arrays"),
        "extraction_timestamp",
        "_token",
    )
    positions = _positions_of(accounts, survivors, "orca", "Position", programs)
    pos_decoded = decode.decode_orca_positions(positions, extra=["extraction_hour", "token"])
    positions_raw = pos_decoded.select(
        "pubkey", "whirlpool", "position_mint", "liquidity", "tick_lower_index", "tick_upper_index",
        "fee_growth_ckpt_a", "fee_owed_a", "fee_growth_ckpt_b", "fee_owed_b", "reward_infos",
        _run_text().alias("extraction_timestamp"), F.col("token").alias("_token"),
    )
    return {"orca_pools_raw": pools_raw, "orca_ticks_raw": ticks_raw, "orca_positions_raw": positions_raw}


def _envelope(name: str, data: Column, address: Column, space: int) -> Column:
    return F.struct(
        address.alias("address"),
        F.struct(F.lit(name).alias("name"), data.alias("data"), F.lit("account").alias("type")).alias("parsed"),
        F.lit("raydium_amm_v3").alias("program"),
        F.lit(space).alias("space"),
    )


def raydium_snapshot(accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> dict[str, DataFrame]:
    """The four Raydium raw tables for every dump, each with a ``_token`` column naming its snapshot file."""
    pools = assembly.attach_raydium_vaults(accounts, token_accounts, mints, programs).checkpoint()
    ext_link = assembly.attach_bitmap_extension(accounts, programs)
    ext_reads = acc.accounts_of_type(accounts, "raydium", "TickArrayBitmapExtension", programs).withColumn(
        "extraction_hour", dump_hour("extraction_timestamp")
    ).dropDuplicates(["address", "extraction_hour"])
    ext = decode.decode_raydium_bitmap_extensions(ext_reads, extra=["extraction_hour"]).select(
        F.col("address").alias("extension_address"),
        "extraction_hour",
        F.struct(
            F.col("address").alias("address"),
            F.struct(
                F.lit("TickArrayBitmapExtension").alias("name"),
                F.struct("poolId", "positiveTickArrayBitmap", "negativeTickArrayBitmap").alias("data"),
                F.lit("account").alias("type"),
            ).alias("parsed"),
            F.lit("raydium_amm_v3").alias("program"),
            F.lit(1832).alias("space"),
            F.lit(None).cast("string").alias("error"),
        ).alias("extension"),
    )
    decoded = decode.decode_raydium_pools(
        pools.withColumnRenamed("pool_address", "address")
        .withColumnRenamed("tokenVault0", "_vault0")
        .withColumnRenamed("tokenVault1", "_vault1"),
        extra=["token", "extraction_hour", "_vault0", "_vault1"],
        reward_structs=True,
    )
    names = [n for n, _ in POOL_STATE]
    with_ext = decoded.join(ext_link.withColumnRenamed("pool_address", "address"), ["address", "extraction_hour"], "left").join(
        ext, ["extension_address", "extraction_hour"], "left"
    )
    pools_raw = with_ext.select(
        F.date_format("extraction_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"),
        _envelope("PoolState", F.struct(*[F.col(n) for n in names]), F.col("address"), 1544).alias("pool"),
        "extension",
        F.col("tickCurrent").alias("currentTick"),
        F.col("tickSpacing").alias("tickSpacing"),
        array_start(F.col("tickCurrent"), F.col("tickSpacing")).alias("currentArrayStart"),
        F.col("_vault0").alias("tokenVault0"),
        F.col("_vault1").alias("tokenVault1"),
        _run_text().alias("extraction_timestamp"),
        F.col("token").alias("_token"),
    )

    survivors = pools.select("pool_address", "extraction_hour", "token", "data")
    arrays = assembly._arrays_of_pools(accounts, survivors, "raydium", "TickArrayState", programs)
    arrays = arrays.withColumn("startTickIndex", B.i32("data", 40))
    named = arrays.join(
        assembly.raydium_named_starts(survivors), ["pool_address", "extraction_hour", "startTickIndex"], "left_semi"
    ).drop("startTickIndex")
    arr_decoded = decode.decode_raydium_tick_arrays(named, extra=["extraction_hour", "pool_address"])
    entries = arr_decoded.select(
        "pool_address",
        "extraction_hour",
        F.struct(
            F.col("address"),
            _envelope("TickArrayState", F.struct("poolId", "startTickIndex", "ticks"), F.col("address"), 10240),
        ).alias("_e"),
    )
    by_pool = entries.groupBy("pool_address", "extraction_hour").agg(F.map_from_entries(F.collect_list("_e")).alias("_m"))
    ticks_raw = survivors.join(by_pool, ["pool_address", "extraction_hour"], "left").select(
        F.col("pool_address").alias("pool"),
        F.coalesce(F.to_json("_m"), F.lit("{}")).alias("tickArrays"),
        _run_text().alias("extraction_timestamp"),
        F.col("token").alias("_token"),
    )

    discovered = acc.pools_by_dump(acc.discover_raydium_pools(accounts, mints, programs))
    protocol = decode.decode_raydium_protocol_positions(
        _positions_of(accounts, discovered, "raydium", "ProtocolPositionState", programs), extra=["extraction_hour", "token"]
    )
    protocol_raw = protocol.select(
        "poolId", "tickLowerIndex", "tickUpperIndex", "liquidity", "feeGrowthInside0LastX64", "feeGrowthInside1LastX64",
        "tokenFeesOwed0", "tokenFeesOwed1", "rewardGrowthInside", _run_text().alias("extraction_timestamp"), F.col("token").alias("_token"),
    )
    personal = decode.decode_raydium_personal_positions(
        _positions_of(accounts, discovered, "raydium", "PersonalPositionState", programs), extra=["extraction_hour", "token"]
    )
    personal_raw = personal.select(
        "nftMint", "poolId", "tickLowerIndex", "tickUpperIndex", "liquidity", "feeGrowthInside0LastX64",
        "feeGrowthInside1LastX64", "tokenFeesOwed0", "tokenFeesOwed1", "rewardInfos",
        _run_text().alias("extraction_timestamp"), F.col("token").alias("_token"),
    )
    return {
        "raydium_pools_raw": pools_raw,
        "raydium_ticks_raw": ticks_raw,
        "raydium_pools_positions_raw": protocol_raw,
        "raydium_personal_position_raw": personal_raw,
    }


def write_snapshots(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every table's runs as snapshot files; returns the written files with row counts."""
    written = []
    for table, df in tables.items():
        dex, kind = SNAPSHOT_FOLDERS[table]
        files = write_snapshot(df, root, dex, kind, F.col("_token"), F.col("extraction_timestamp").try_cast("timestamp_ntz"))
        written.append(files.select(F.lit(table).alias("table_name"), "*"))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def snapshot_from_accounts(spark: SparkSession, dex: str, accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, root: str) -> DataFrame:
    """Build one exchange's raw tables from the dumps and write them as snapshot files under ``root``."""
    checkpoint_root(spark)
    tables = orca_snapshot(accounts, token_accounts, mints) if dex == "orca" else raydium_snapshot(accounts, token_accounts, mints)
    return write_snapshots(tables, root)


def accounts_to_models(spark: SparkSession, accounts: DataFrame, token_accounts: DataFrame, mints: DataFrame, snapshot_root: str, model_root: str) -> DataFrame:
    """End to end: dumps to snapshot files, files back to raw tables, raw tables to every model."""
    snapshot_from_accounts(spark, "orca", accounts, token_accounts, mints, snapshot_root)
    snapshot_from_accounts(spark, "raydium", accounts, token_accounts, mints, snapshot_root)
    return models.build_models(spark, snapshot_root, model_root, fmt="snapshots")
