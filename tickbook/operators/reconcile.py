"""Cross-checks between curves, pools and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numbers import integer_text
from tickbook.functions.times import run_time
from tickbook.operators.common import running_sum
from tickbook.operators.history import orca_pool_runs


def position_coverage(positions: DataFrame, ticks: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Liquidity of positions covering each requested tick, by sweeping.

    ``positions``: ``pool, ts, lower, upper, liquidity`` (one row per distinct
    position). ``ticks``: ``pool, ts, tick_index`` plus any ``carry`` columns,
    which come back unchanged. A position adds its liquidity at ``lower`` and
    removes it at ``upper``; the running sum of those events at tick t is the
    liquidity with lower <= t < upper. This replaces a range join (every tick
    against every position of its pool) with one aggregation and one
    bucketed running sum.
    """
    carry = carry or []
    dtype = positions.schema["liquidity"].dataType
    nothing = [F.lit(None).alias(c) for c in carry]
    events = positions.select(
        "pool", "ts", F.col("lower").alias("tick_index"), F.col("liquidity").alias("delta"), F.lit(False).alias("wanted"), *nothing
    ).unionByName(
        positions.select(
            "pool", "ts", F.col("upper").alias("tick_index"), (-F.col("liquidity")).cast(dtype).alias("delta"), F.lit(False).alias("wanted"), *nothing
        ),
        allowMissingColumns=False,
    )
    wanted = ticks.select("pool", "ts", "tick_index", F.lit(None).cast(dtype).alias("delta"), F.lit(True).alias("wanted"), *carry)
    events = events.select("pool", "ts", "tick_index", "delta", "wanted", *[F.col(c).cast(wanted.schema[c].dataType) for c in carry])
    merged = events.unionByName(wanted).groupBy("pool", "ts", "tick_index").agg(
        F.sum("delta").cast("decimal(38,0)").alias("delta"), F.max("wanted").alias("wanted"), *[F.max(c).alias(c) for c in carry]
    )
    swept = running_sum(merged, ["pool", "ts"], "tick_index", "delta", "covered")
    return swept.where("wanted").select(
        "pool", "ts", "tick_index", F.coalesce("covered", F.lit(0)).cast("decimal(38,0)").alias("covered"), *carry
    )


def curve_position_reconciliation(curve: DataFrame, curve_run, positions_raw: DataFrame) -> DataFrame:
    """Latest Orca curve versus the liquidity of the positions covering each tick.

    ``curve``: ``pool, tick_index, active_liquidity`` of the run ``curve_run``
    (a Column holding that run's time). The curve value rides through the
    sweep, so no join back to the curve is needed.
    """
    pos = (
        positions_raw.where(run_time("extraction_timestamp") == curve_run)
        .select(
            F.col("whirlpool").alias("pool"),
            run_time("extraction_timestamp").alias("ts"),
            "pubkey",
            F.col("tick_lower_index").alias("lower"),
            F.col("tick_upper_index").alias("upper"),
            integer_text("liquidity").alias("liquidity"),
        )
        .dropDuplicates(["pubkey", "ts"])
        .where(F.col("liquidity").isNotNull())
        .drop("pubkey")
    )
    ticks = curve.where(F.col("tick_index").isNotNull()).select("pool", curve_run.alias("ts"), "tick_index", "active_liquidity")
    cov = position_coverage(pos, ticks, carry=["active_liquidity"])
    return cov.select(
        "pool",
        "tick_index",
        F.col("active_liquidity").alias("curve_liquidity"),
        F.col("covered").alias("position_liquidity"),
        (F.col("active_liquidity") - F.col("covered")).cast("decimal(38,0)").alias("difference"),
    )


def protocol_position_reconciliation(protocol_raw: DataFrame, personal_raw: DataFrame) -> DataFrame:
    """Raydium protocol positions versus the sum of personal positions on the same range and run."""
    key = ["poolId", "tickLowerIndex", "tickUpperIndex", "extraction_timestamp"]
    # Protocol rows equal in pool, range and run are copies: de-duplicate on that key.
    proto = (
        protocol_raw.select(
            "poolId", "tickLowerIndex", "tickUpperIndex", run_time("extraction_timestamp").alias("extraction_timestamp"),
            integer_text("liquidity").alias("liq"),
        )
        .dropDuplicates(key)
        .select(*key, F.col("liq").alias("p"), F.lit(None).cast("decimal(38,0)").alias("q"))
    )
    personal = (
        personal_raw.select(
            "nftMint", "poolId", "tickLowerIndex", "tickUpperIndex",
            run_time("extraction_timestamp").alias("extraction_timestamp"), integer_text("liquidity").alias("liq"),
        )
        .dropDuplicates(["nftMint", "extraction_timestamp"])
        .select(*key, F.lit(None).cast("decimal(38,0)").alias("p"), F.col("liq").alias("q"))
    )
    both = proto.unionByName(personal).groupBy(*key).agg(
        F.sum("p").cast("decimal(38,0)").alias("protocol_liquidity"),
        F.sum("q").cast("decimal(38,0)").alias("personal_liquidity"),
    )
    return both.select(
        *key,
        "protocol_liquidity",
        "personal_liquidity",
        F.coalesce(F.col("protocol_liquidity") == F.col("personal_liquidity"), F.lit(False)).alias("matches"),
    )


def curve_vs_pool_liquidity(pools_raw: DataFrame, curve: DataFrame) -> DataFrame:
    """Each latest-run Orca pool's stored liquidity against the curve at its current tick.

    The curve value is the one at the greatest curve tick not above the
    current tick: an equi-join on pool then a per-pool ``max_by``, so each
    curve row meets at most one pool row.
    """
    runs = orca_pool_runs(pools_raw)
    newest = runs.select(F.max("extraction_timestamp")).scalar()
    pools = runs.where(F.col("extraction_timestamp") == newest).select(
        "pool_address", "tick_current_index", integer_text("liquidity_text").alias("stored_liquidity")
    )
    below = (
        curve.where(F.col("tick_index").isNotNull())
        .join(pools.select(F.col("pool_address").alias("pool"), "tick_current_index"), "pool")
        .where(F.col("tick_index") <= F.col("tick_current_index"))
        .groupBy("pool")
        .agg(F.max_by("active_liquidity", "tick_index").alias("curve_liquidity"))
    )
    out = pools.join(below.withColumnRenamed("pool", "pool_address"), "pool_address", "left")
    return out.select(
        "pool_address",
        "tick_current_index",
        "stored_liquidity",
        "curve_liquidity",
        F.coalesce(F.col("stored_liquidity") == F.col("curve_liquidity"), F.lit(False)).alias("matches"),
    )


def _value_at(tick: Column) -> Column:
    """A curve's value at a tick: that of its last tick up to there, 0 before its first."""
    upto = F.col("tick_index") <= tick
    value = F.max_by(F.when(upto, F.col("active_liquidity")), F.when(upto, F.col("tick_index")))
    return F.when(F.count_if(upto) == 0, F.lit(0).cast("decimal(38,0)")).otherwise(value)


def liquidity_near_price(curve: DataFrame, pools: DataFrame, ticks_each_side: int = 1000) -> DataFrame:
    """Liquidity in effect at each pool's current tick and its range within ``ticks_each_side`` ticks.

    ``curve``: ``pool, tick_index, active_liquidity``; ``pools``: ``pool_address,
    tick_current_index``. The liquidity in effect at tick t is the curve value of the
    greatest curve tick not above t, and 0 below the first curve tick. Over the window [current - N, current + N] it is
    the value in effect at the lower edge plus every curve value inside the window,
    so one equi-join on pool and one per-pool aggregation suffice.
    """
    n = ticks_each_side
    joined = curve.where(F.col("tick_index").isNotNull()).join(
        pools.select(F.col("pool_address").alias("pool"), "tick_current_index"), "pool"
    )
    lo = F.col("tick_current_index") - n
    hi = F.col("tick_current_index") + n
    t, v = F.col("tick_index"), F.col("active_liquidity")
    agg = joined.groupBy("pool").agg(
        _value_at(F.col("tick_current_index")).alias("at_current"),
        _value_at(lo).alias("at_edge"),
        F.min(F.when((t > lo) & (t <= hi), v)).alias("_min_in"),
        F.max(F.when((t > lo) & (t <= hi), v)).alias("_max_in"),
    )
    out = pools.join(agg.withColumnRenamed("pool", "pool_address"), "pool_address", "left")
    return out.select(
        "pool_address",
        "tick_current_index",
        F.col("at_current").cast("decimal(38,0)").alias("liquidity_at_current"),
        F.least("at_edge", "_min_in").cast("decimal(38,0)").alias("min_liquidity_near"),
        F.greatest("at_edge", "_max_in").cast("decimal(38,0)").alias("max_liquidity_near"),
        F.lit(n).alias("ticks_each_side"),
    )
