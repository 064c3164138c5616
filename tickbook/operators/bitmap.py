"""Raydium tick-array bitmaps: which arrays a pool has initialized.

A pool's 16-word bitmap marks initialized tick arrays; bit b names the
array starting at (b - 512) * 60 * tickSpacing. Expanding it and joining
to the stored arrays replaces the per-array address lookups of a live
reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.times import run_time
from tickbook.operators.history import raydium_pool_runs

TICKS_PER_ARRAY = 60
WORDS = 16
CENTER_BIT = 512


def set_bits(words: Column) -> Column:
    """Positions of the set bits of a list of unsigned 64-bit words given as decimal text,
    lowest bit first: 64 * word index + bit index."""
    signed = F.transform(words, lambda w: F.conv(w, 10, -10).cast("bigint"))
    per_word = F.transform(
        signed,
        lambda v, i: F.when(v == 0, F.array().cast("array<int>")).otherwise(
            F.filter(
                F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(F.getbit(v, b) == 1, i * 64 + b)),
                lambda x: x.isNotNull(),
            )
        ),
    )
    return F.flatten(per_word)


def expand_tick_bitmap(pools_raw: DataFrame) -> DataFrame:
    """One row per set bit of each pool's bitmap per run, with the array start it names."""
    rows = pools_raw.select(
        F.col("pool.address").alias("pool_address"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
        F.col("tickSpacing").alias("spacing"),
        F.col("pool.parsed.data.tickArrayBitmap").alias("words"),
    )
    bits = rows.select(
        "pool_address", "extraction_timestamp", "spacing", F.explode(set_bits(F.col("words"))).alias("bit")
    )
    return bits.select(
        "pool_address",
        "extraction_timestamp",
        F.col("bit").cast("int").alias("bit"),
        ((F.col("bit") - CENTER_BIT) * TICKS_PER_ARRAY * F.col("spacing")).cast("int").alias("start_tick_index"),
    ).dropDuplicates(["pool_address", "extraction_timestamp", "bit"])


_STORED_SCHEMA = "map<string, struct<address: string, parsed: struct<data: struct<poolId: string, startTickIndex: int>>>>"


def stored_tick_arrays(ticks_raw: DataFrame) -> DataFrame:
    """Every stored tick array: ``pool_address, extraction_timestamp, start_tick_index, tick_array_address``."""
    env = ticks_raw.select(
        F.explode(F.map_values(F.from_json("tickArrays", _STORED_SCHEMA))).alias("e"),
        run_time("extraction_timestamp").alias("extraction_timestamp"),
    )
    return env.select(
        F.col("e.parsed.data.poolId").alias("pool_address"),
        "extraction_timestamp",
        F.col("e.parsed.data.startTickIndex").alias("start_tick_index"),
        F.col("e.address").alias("tick_array_address"),
    ).dropDuplicates(["pool_address", "extraction_timestamp", "start_tick_index", "tick_array_address"])


def resolve_tick_arrays(pools_raw: DataFrame, ticks_raw: DataFrame) -> DataFrame:
    """Bitmap-named starts matched to the stored array of the same pool, start and run."""
    starts = expand_tick_bitmap(pools_raw).select("pool_address", "extraction_timestamp", "start_tick_index")
    stored = stored_tick_arrays(ticks_raw)
    return starts.join(stored, ["pool_address", "extraction_timestamp", "start_tick_index"], "inner").select(
        "pool_address", "extraction_timestamp", "start_tick_index", "tick_array_address"
    )


def missing_tick_arrays(pools_raw: DataFrame, ticks_raw: DataFrame) -> DataFrame:
    """Starts on one side only: named by the bitmap but not stored ('missing'),
    or stored but named by no bit ('unlisted'); only runs with a pool row."""
    key = ["pool_address", "extraction_timestamp", "start_tick_index"]
    starts = expand_tick_bitmap(pools_raw).select(*key, F.lit(1).alias("named"), F.lit(0).alias("stored"))
    present = pools_raw.select(
        F.col("pool.address").alias("pool_address"), run_time("extraction_timestamp").alias("extraction_timestamp")
    ).distinct()
    stored = (
        stored_tick_arrays(ticks_raw)
        .join(present, ["pool_address", "extraction_timestamp"], "left_semi")
        .select(*key, F.lit(0).alias("named"), F.lit(1).alias("stored"))
    )
    sides = starts.unionByName(stored).groupBy(*key).agg(F.max("named").alias("named"), F.max("stored").alias("stored"))
    return sides.where(F.col("named") != F.col("stored")).select(
        *key, F.when(F.col("named") == 1, F.lit("missing")).otherwise(F.lit("unlisted")).alias("issue")
    )


def array_start(tick: Column, spacing: Column) -> Column:
    """Start of the tick array holding ``tick``: floored once, also for negative ticks."""
    width = spacing * TICKS_PER_ARRAY
    return (tick - F.pmod(tick, width)).cast("int")


def current_tick_array_start(pools_raw: DataFrame) -> DataFrame:
    """Array start of each pool's current tick against the stored value (one row per pool and run)."""
    runs = raydium_pool_runs(pools_raw)
    start = array_start(F.col("current_tick"), F.col("tick_spacing"))
    return runs.select(
        "pool_address",
        "extraction_timestamp",
        "current_tick",
        "tick_spacing",
        start.alias("array_start"),
        "stored_start",
        (F.col("stored_start") == start).alias("matches"),
    )
