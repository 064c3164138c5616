"""Compatibility variants that reproduce four quirks of the original pipeline.

The default operators fix these; pass through here only to reproduce
numbers published by the original models:

* the Orca spacing join matches a pool's rows of every run, so with N
  snapshots each tick appears N times and the curve reaches N times its
  value;
* a tick array whose pool has no pool row gets spacing 0, so all its slots
  collapse onto the array start (window ties are then broken by slot);
* the array start of a negative tick off a boundary is floored twice;
* the Raydium current tick is read as unsigned 32-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numbers import integer_text
from tickbook.operators.bitmap import TICKS_PER_ARRAY
from tickbook.operators.common import latest_run
from tickbook.operators.silver import flatten_orca_ticks


def orca_active_liquidity_compat(ticks_raw: DataFrame, pools_raw: DataFrame) -> DataFrame:
    """Kept slots of the newest run, joined to pool rows of every run on the pool alone."""
    rows = latest_run(ticks_raw, where=F.size("tick_arrays.start_tick_index") > 0)
    slots = flatten_orca_ticks(rows).withColumn("net", integer_text("liquidity_net"))
    spacing = pools_raw.select(F.col("whirlpool.pubkey").alias("_pool"), F.col("whirlpool.tick_spacing").alias("_sp"))
    joined = slots.join(spacing, slots["pool"] == spacing["_pool"], "left")
    sp = F.coalesce(F.col("_sp"), F.lit(0))
    return joined.where(F.col("initialized") | F.coalesce(F.col("net") != 0, F.lit(False))).select(
        "pool",
        (F.col("startindex") + (F.col("slot_index_1_based") - 1) * sp).cast("int").alias("tick_index"),
        "slot_index_1_based",
        F.col("net").alias("liquidity_net"),
        integer_text("liquidity_gross").alias("liquidity_gross"),
        "extraction_timestamp",
    )


def orca_liquidity_distribution_compat(active: DataFrame) -> DataFrame:
    """The running sum over one window per pool, ties broken by slot, as originally published."""
    w = Window.partitionBy("pool").orderBy("tick_index", "slot_index_1_based").rowsBetween(Window.unboundedPreceding, 0)
    return active.select("pool", "tick_index", F.sum("liquidity_net").over(w).alias("active_liquidity")).orderBy("tick_index")


def array_start_compat(tick: Column, spacing: Column) -> Column:
    """Array start floored twice for negative ticks off a boundary."""
    width = spacing * TICKS_PER_ARRAY
    once = tick - F.pmod(tick, width)
    return F.when((tick < 0) & (F.pmod(tick, width) != 0), once - width).otherwise(once).cast("int")


def tick_current_compat(tick: Column) -> Column:
    """A signed current tick read back as unsigned 32-bit."""
    return F.pmod(tick.cast("bigint"), F.lit(2**32))
