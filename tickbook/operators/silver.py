"""Silver models: latest snapshot, tick flattening, tick indexes and keep rules."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numbers import integer_text
from tickbook.functions.times import newest_first, run_time
from tickbook.operators.common import latest_run, nulls_last, pick_one, with_bucket
from tickbook.sources.schemas import RAYDIUM_TICK_SLOTS_MAP
from tickbook.operators.staging import (
    ORCA_POOL_COLUMNS,
    raydium_metadata_columns,
    raydium_tick_envelopes,
    stg_orca_pools,
)


def latest_snapshot(df: DataFrame, ts: str = "extraction_timestamp") -> DataFrame:
    """Rows of the newest run of the whole table, columns unchanged, repeats kept."""
    return latest_run(df, ts)


def is_kept(*amounts: str) -> Column:
    """Whether a tick slot is on its pool's curve: initialized, or one of these amounts is not zero."""
    return reduce(or_, [F.coalesce(F.col(a) != 0, F.lit(False)) for a in amounts], F.coalesce("initialized", F.lit(False)))


def flatten_orca_ticks(ticks_raw: DataFrame, *more: str) -> DataFrame:
    """One row per tick slot of every array of every run, with its 1-based slot position and ``more`` of its fields."""
    arrays = ticks_raw.select(
        "pool", F.explode("tick_arrays").alias("a"), run_time("extraction_timestamp").alias("extraction_timestamp")
    )
    return arrays.select(
        "pool",
        F.col("a.start_tick_index").alias("startindex"),
        F.posexplode("a.ticks").alias("pos", "s"),
        "extraction_timestamp",
    ).select(
        "pool",
        "startindex",
        (F.col("pos") + 1).alias("slot_index_1_based"),
        F.col("s.initialized").alias("initialized"),
        F.col("s.liquidity_net").alias("liquidity_net"),
        F.col("s.liquidity_gross").alias("liquidity_gross"),
        "extraction_timestamp",
        *[F.col(f"s.{name}").alias(name) for name in more],
    )


def orca_pool_spacing(pools_raw: DataFrame) -> DataFrame:
    """Tick spacing per (pool, run): one row even when a pool repeats within a run."""
    return (
        pools_raw.select(
            F.col("whirlpool.pubkey").alias("_pool"),
            run_time("extraction_timestamp").alias("_ts"),
            F.col("whirlpool.tick_spacing").alias("tick_spacing"),
        )
        .groupBy("_pool", "_ts")
        .agg(F.min("tick_spacing").alias("tick_spacing"))
    )


def orca_tick_index(slots: DataFrame, pools_raw: DataFrame, *more: str) -> DataFrame:
    """Tick index of each slot from the spacing of its pool in the same run (null without a pool row); keeps ``more`` columns."""
    spacing = orca_pool_spacing(pools_raw)
    joined = slots.join(
        spacing,
        (slots["pool"] == spacing["_pool"]) & (slots["extraction_timestamp"] == spacing["_ts"]),
        "left",
    )
    return joined.select(
        "pool",
        "startindex",
        "slot_index_1_based",
        "tick_spacing",
        (F.col("startindex") + (F.col("slot_index_1_based") - 1) * F.col("tick_spacing")).alias("tick_index"),
        "initialized",
        "liquidity_net",
        "liquidity_gross",
        "extraction_timestamp",
        *more,
    )


def orca_kept_slots(ticks_raw: DataFrame, pools_raw: DataFrame, latest: bool = True) -> DataFrame:
    """Kept Orca slots with tick index and a ``_bucket`` column, partitioned by (pool, run, bucket).

    With ``latest`` only the newest run holding tick arrays is used;
    otherwise every run. Repeated tick rows and arrays count once per
    (pool, run, array start, slot); that de-duplication reuses the single
    shuffle by (pool, run, bucket) that the curve's running sum needs next.
    """
    rows = latest_run(ticks_raw, where=F.size("tick_arrays.start_tick_index") > 0) if latest else ticks_raw
    slots = flatten_orca_ticks(rows).withColumn("liquidity_net_d", integer_text("liquidity_net")).where(is_kept("liquidity_net_d"))
    indexed = orca_tick_index(slots.drop("liquidity_net").withColumnRenamed("liquidity_net_d", "liquidity_net"), pools_raw)
    typed = indexed.select(
        "pool",
        "startindex",
        "slot_index_1_based",
        "tick_index",
        F.col("liquidity_net").cast("decimal(38,0)").alias("liquidity_net"),
        integer_text("liquidity_gross").alias("liquidity_gross"),
        "extraction_timestamp",
    )
    bucketed = with_bucket(typed, ["pool", "extraction_timestamp"], "tick_index")
    return bucketed.dropDuplicates(["pool", "extraction_timestamp", "_bucket", "startindex", "slot_index_1_based"])


def orca_active_liquidity(ticks_raw: DataFrame, pools_raw: DataFrame, latest: bool = True) -> DataFrame:
    """Kept slots (initialized, or nonzero integer net) with their tick index.

    Null ``tick_index`` when the pool has no pool row in the same run.
    """
    return orca_kept_slots(ticks_raw, pools_raw, latest).select(
        "pool", "tick_index", "liquidity_net", "liquidity_gross", "extraction_timestamp"
    )


def flatten_raydium_ticks(ticks_raw: DataFrame) -> DataFrame:
    """One row per slot (with a tick) of every tick array of every run."""
    env = raydium_tick_envelopes(ticks_raw, RAYDIUM_TICK_SLOTS_MAP)
    slots = env.select(
        F.col("e.parsed.data.poolId").alias("poolId"),
        F.col("e.parsed.data.startTickIndex").alias("startTickIndex"),
        F.explode("e.parsed.data.ticks").alias("s"),
        "extraction_timestamp",
    )
    return slots.where(F.col("s.tick").isNotNull()).select(
        "poolId",
        "startTickIndex",
        F.col("s.tick").alias("tick_index"),
        F.coalesce(F.col("s.initialized"), F.lit(False)).alias("initialized"),
        F.col("s.liquidityNet").alias("liquidity_net"),
        F.col("s.liquidityGross").alias("liquidity_gross"),
        "extraction_timestamp",
    )


def tick_array_count() -> Column:
    """How many tick arrays a Raydium tick row holds in its JSON text; null or less than 1 for none."""
    return F.size(F.json_object_keys("tickArrays"))


def raydium_kept_slots(ticks_raw: DataFrame, latest: bool = True) -> DataFrame:
    """Kept Raydium slots with a ``_bucket`` column, partitioned by (poolId, run, bucket).

    Of a table with ``tick_array_count``, as ingestion writes it, only the newest run's JSON is read.
    """
    arrays = F.col("tick_array_count") if "tick_array_count" in ticks_raw.columns else tick_array_count()
    rows = latest_run(ticks_raw, where=arrays > 0) if latest else ticks_raw
    slots = flatten_raydium_ticks(rows)
    kept = slots.select(
        "poolId",
        "tick_index",
        "initialized",
        integer_text("liquidity_net").alias("liquidity_net"),
        integer_text("liquidity_gross").alias("liquidity_gross"),
        "extraction_timestamp",
    ).where(is_kept("liquidity_net", "liquidity_gross"))
    bucketed = with_bucket(kept.drop("initialized"), ["poolId", "extraction_timestamp"], "tick_index")
    return bucketed.dropDuplicates(["poolId", "extraction_timestamp", "_bucket", "tick_index"])


def raydium_active_liquidity(ticks_raw: DataFrame, latest: bool = True) -> DataFrame:
    """Kept Raydium slots: initialized, or nonzero net, or nonzero gross."""
    return raydium_kept_slots(ticks_raw, latest).select(
        "poolId", "tick_index", "liquidity_net", "liquidity_gross", "extraction_timestamp"
    )


def orca_pool_metadata(pools_raw: DataFrame) -> DataFrame:
    """Latest-run Orca pools, one row per pool (a repeated pool keeps its smallest token)."""
    latest = stg_orca_pools(latest_run(pools_raw))
    return pick_one(latest, ["pool_address"], [nulls_last(F.col("pool_token"))]).select(*ORCA_POOL_COLUMNS)


def _raydium_latest_pools(pools_raw: DataFrame) -> DataFrame:
    """Latest-run Raydium pool rows, one per pool: latest fetch time, then smallest vault-0 amount."""
    latest = latest_run(pools_raw).withColumn("_addr", F.col("pool.address"))
    picked = pick_one(
        latest,
        ["_addr"],
        [
            F.struct(run_time("timestamp").isNull(), newest_first(run_time("timestamp"))),
            F.col("tokenVault0.amount").try_cast("double"),
            F.col("tokenVault0.amount"),
        ],
    )
    return picked.drop("_addr")


def raydium_pool_metadata(pools_raw: DataFrame) -> DataFrame:
    """Latest-run Raydium pools in the 39 published columns."""
    return raydium_metadata_columns(_raydium_latest_pools(pools_raw))
