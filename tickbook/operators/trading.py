"""What pools trade and what positions hold and earn, on both exchanges.

Token a is Orca's a and Raydium's 0, token b the other. A pool's price is the square root of
what one a costs in b, both in base units; tick t lies at 1.0001^(t/2).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickbook.functions.numbers import integer_text, is_integer_text
from tickbook.functions.times import run_time
from tickbook.operators.history import liquidity_curve_history, orca_pool_runs, raydium_pool_runs
from tickbook.operators.silver import flatten_orca_ticks, is_kept, orca_tick_index
from tickbook.operators.staging import parse_tick_arrays

#: Amounts that swaps are quoted for, in base units.
QUOTED = (10**6, 10**9, 10**12)

_GROWTHS_MAP = """MAP<STRING, STRUCT<parsed: STRUCT<data: STRUCT<ticks: ARRAY<STRUCT<tick: INT, liquidityNet: STRING,
  liquidityGross: STRING, initialized: BOOLEAN, feeGrowthOutside0X64: STRING, feeGrowthOutside1X64: STRING>>>>>>"""


def root_price(tick: Column) -> Column:
    """The square-root price at a tick. The exponential keeps 14 digits even at the outermost ticks."""
    return F.exp(tick * F.lit(math.log1p(0.0001) / 2))


def _integer(c: str) -> Column:
    """Integer text, else null."""
    return F.when(is_integer_text(c), F.col(c))


def pool_states(orca_pools: DataFrame, raydium_pools: DataFrame) -> DataFrame:
    """Per exchange, pool and run: square-root price (null if unreadable), current tick and both fee growths as text."""
    whirlpool = {"price": "sqrt_price", "tick": "tick_current_index", "growth_a": "fee_growth_global_a", "growth_b": "fee_growth_global_b"}
    clmm = {"price": "sqrtPriceX64", "tick": "tickCurrent", "growth_a": "feeGrowthGlobal0X64", "growth_b": "feeGrowthGlobal1X64"}
    orca = orca_pool_runs(orca_pools, *[F.col(f"whirlpool.{source}").alias(name) for name, source in whirlpool.items()])
    raydium = raydium_pool_runs(raydium_pools, *[F.col(f"pool.parsed.data.{source}").alias(name) for name, source in clmm.items()])
    return _both(orca, raydium).select(
        "dex", F.col("pool_address").alias("pool"), "extraction_timestamp", "tick", "growth_a", "growth_b",
        (_integer("price").cast("double") / F.lit(2.0**64)).alias("price"),
    )


def _both(orca: DataFrame, raydium: DataFrame) -> DataFrame:
    shared = [c for c in orca.columns if c in raydium.columns]
    return orca.select(F.lit("orca").alias("dex"), *shared).unionByName(raydium.select(F.lit("raydium").alias("dex"), *shared))


def pool_trading_volume(raydium_pools: DataFrame) -> DataFrame:
    """Per Raydium pool and run: how much of both tokens was traded since the pool's previous run, and the fees taken.

    Differences of counters over the pool's life. Null in the first run, and where a counter is no integer or
    has fallen. The window holds one row per run of one pool.
    """
    counters = ["swapInAmountToken0", "swapOutAmountToken0", "swapInAmountToken1", "swapOutAmountToken1", "totalFeesToken0", "totalFeesToken1"]
    runs = raydium_pool_runs(raydium_pools, *[F.col(f"pool.parsed.data.{c}").alias(c) for c in counters])
    of_pool = Window.partitionBy("pool_address").orderBy("extraction_timestamp")
    counted = runs.select(
        "pool_address", "extraction_timestamp", F.lag("extraction_timestamp").over(of_pool).alias("prev_extraction_timestamp"),
        *[F.struct(integer_text(c).alias("now"), F.lag(integer_text(c)).over(of_pool).alias("before")).alias(c) for c in counters],
    )

    def growth(c: str) -> Column:
        return F.when(F.col(f"{c}.now") >= F.col(f"{c}.before"), F.col(f"{c}.now") - F.col(f"{c}.before"))

    return counted.select(
        "pool_address", "extraction_timestamp", "prev_extraction_timestamp",
        *[(growth(f"swapInAmountToken{i}") + growth(f"swapOutAmountToken{i}")).cast("decimal(38,0)").alias(f"volume_{i}") for i in (0, 1)],
        *[growth(f"totalFeesToken{i}").cast("decimal(20,0)").alias(f"fees_{i}") for i in (0, 1)],
    )


def positions(orca_positions: DataFrame, raydium_positions: DataFrame) -> DataFrame:
    """Positions of both exchanges in every run, repeated rows once, under common names."""
    names = ["position", "pool", "lower", "upper", "liquidity", "checkpoint_a", "owed_a", "checkpoint_b", "owed_b"]
    orca = ["pubkey", "whirlpool", "tick_lower_index", "tick_upper_index", "liquidity", "fee_growth_ckpt_a", "fee_owed_a", "fee_growth_ckpt_b", "fee_owed_b"]
    raydium = ["nftMint", "poolId", "tickLowerIndex", "tickUpperIndex", "liquidity", "feeGrowthInside0LastX64", "tokenFeesOwed0", "feeGrowthInside1LastX64", "tokenFeesOwed1"]

    def named(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.select(run_time().alias("extraction_timestamp"), *[F.col(c).alias(name) for c, name in zip(columns, names)])

    return _both(named(orca_positions, orca), named(raydium_positions, raydium))


def position_token_amounts(held: DataFrame, states: DataFrame) -> DataFrame:
    """Per position and run: how much of both tokens it holds, without fees, and whether the pool's tick is in its range.

    Takes ``positions`` and ``pool_states``. Amounts are null without a readable liquidity, price or range, and all
    three are null if the pool is missing from the run.
    """
    rows = held.select("dex", "position", "pool", "extraction_timestamp", "lower", "upper", "liquidity").distinct()
    joined = rows.join(states, ["dex", "pool", "extraction_timestamp"], "left")
    low, high, size = root_price(F.col("lower")), root_price(F.col("upper")), _integer("liquidity").cast("double")
    at = F.when(F.col("price").isNotNull(), F.least(F.greatest("price", low), high))
    valid = F.col("lower") < F.col("upper")
    return joined.select(
        "dex", "position", "pool", "extraction_timestamp",
        F.when(valid, size * (high - at) / (at * high)).alias("amount_a"),
        F.when(valid, size * (at - low)).alias("amount_b"),
        ((F.col("lower") <= F.col("tick")) & (F.col("tick") < F.col("upper"))).alias("in_range"),
    )


def tick_growths(orca_ticks: DataFrame, orca_pools: DataFrame, raydium_ticks: DataFrame) -> DataFrame:
    """Per pool, run and tick on the pool's curve: the fee growths outside it, as text."""
    fields = ["fee_growth_outside_a", "fee_growth_outside_b"]
    slots = flatten_orca_ticks(orca_ticks, *fields).withColumn("liquidity_net", integer_text("liquidity_net")).where(is_kept("liquidity_net"))
    orca = orca_tick_index(slots, orca_pools, *fields).select(
        "pool", "extraction_timestamp", F.col("tick_index").alias("at_tick"), *[F.col(c).alias(c[-1]) for c in fields]
    )
    arrays = raydium_ticks.select("pool", run_time().alias("extraction_timestamp"), F.explode(F.map_values(parse_tick_arrays(schema=_GROWTHS_MAP))).alias("e"))
    raydium = (
        arrays.select("pool", "extraction_timestamp", F.explode("e.parsed.data.ticks").alias("s"))
        .select(
            "pool", "extraction_timestamp", F.col("s.tick").alias("at_tick"), "s.initialized",
            integer_text("s.liquidityNet").alias("net"), integer_text("s.liquidityGross").alias("gross"),
            F.col("s.feeGrowthOutside0X64").alias("a"), F.col("s.feeGrowthOutside1X64").alias("b"),
        )
        .where(is_kept("net", "gross"))
    )
    kept = _both(orca, raydium).where("at_tick is not null")
    return kept.groupBy("dex", "pool", "extraction_timestamp", "at_tick").agg(F.min(F.struct("a", "b")).alias("outside"))


@F.pandas_udf(StringType())
def _uncollected(
    liquidity: pd.Series, owed: pd.Series, checkpoint: pd.Series, growth: pd.Series, lower: pd.Series, upper: pd.Series, above_lower: pd.Series, below_upper: pd.Series
) -> pd.Series:
    """Fees owed plus those since the checkpoint. Growths are 128-bit counters that wrap, so this needs Python's integers."""

    def fee(*row) -> str | None:
        if any(value is None for value in row):
            return None
        size, due, since, total, low, high = map(int, row[:6])
        below = low if row[6] else total - low
        above = high if row[7] else total - high
        return str(due + (size * ((total - below - above - since) % 2**128) >> 64))

    return pd.Series(map(fee, liquidity, owed, checkpoint, growth, lower, upper, above_lower, below_upper), dtype=object)


def position_uncollected_fees(held: DataFrame, states: DataFrame, growths: DataFrame) -> DataFrame:
    """Per position and run: fees of both tokens earned but not collected, exact, as decimal digits.

    Takes ``positions``, ``pool_states`` and ``tick_growths``. A fee is null if the pool's row, a tick of the range
    or an integer is missing.
    """
    run = ["dex", "pool", "extraction_timestamp"]
    ends = [growths.select(*run, F.col("at_tick").alias(end), F.col("outside").alias(f"{end}_outside")) for end in ("lower", "upper")]
    joined = held.distinct().join(states, run, "left").join(ends[0], [*run, "lower"], "left").join(ends[1], [*run, "upper"], "left")
    fees = [
        _uncollected(
            *[_integer(c) for c in ("liquidity", f"owed_{t}", f"checkpoint_{t}", f"growth_{t}", f"lower_outside.{t}", f"upper_outside.{t}")],
            F.col("tick") >= F.col("lower"), F.col("tick") < F.col("upper"),
        ).alias(f"fee_{t}")
        for t in "ab"
    ]
    return joined.select("dex", "position", "pool", "extraction_timestamp", *fees)


def swap_quotes(orca_pools: DataFrame, orca_ticks: DataFrame, raydium_pools: DataFrame, raydium_ticks: DataFrame) -> DataFrame:
    """What selling set amounts of either token to each pool of an exchange's newest run pays, without fees.

    Between two ticks of a pool's curve its liquidity is constant, so that stretch takes and pays fixed amounts.
    Their running sums, away from the current price, say how much of an amount each stretch gets. The windows hold
    one pool's curve of one run, at most 887,273 ticks. Null without a readable price.
    """
    states = pool_states(orca_pools, raydium_pools)
    newest = [pools.select(F.max(run_time())).scalar() for pools in (orca_pools, raydium_pools)]
    pools = states.where(F.col("extraction_timestamp") == F.when(F.col("dex") == "orca", newest[0]).otherwise(newest[1])).select("dex", "pool", "price")
    curves = liquidity_curve_history(
        orca_ticks.where(run_time() == newest[0]), orca_pools.where(run_time() == newest[0]), raydium_ticks.where(run_time() == newest[1])
    ).where("tick_index is not null")
    upwards = Window.partitionBy("dex", "pool").orderBy("tick_index")
    low, high = root_price(F.col("tick_index")), root_price(F.lead("tick_index").over(upwards))
    size = F.greatest(F.coalesce(F.col("active_liquidity").cast("double"), F.lit(0.0)), F.lit(0.0))
    stretches = pools.join(curves, ["dex", "pool"], "left").select("dex", "pool", "price", "tick_index", low.alias("low"), high.alias("high"), size.alias("size"))

    # The part of each stretch below the price is open to sellers of a, the part above to sellers of b.
    top, bottom = F.least("high", "price"), F.greatest("low", "price")
    open_to = {
        "a": F.when((F.col("high") > F.col("low")) & (top > F.col("low")), F.col("size") * (top - F.col("low")) / (top * F.col("low"))),
        "b": F.when(F.col("high") > bottom, F.col("size") * (F.col("high") - bottom)),
    }
    order = {"a": Window.partitionBy("dex", "pool").orderBy(F.desc("tick_index")), "b": upwards}
    taken = stretches.select("*", top.alias("top"), bottom.alias("bottom"), *[F.coalesce(c, F.lit(0.0)).alias(f"room_{t}") for t, c in open_to.items()]).select(
        "*", *[F.coalesce(F.sum(f"room_{t}").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias(f"before_{t}") for t, w in order.items()]
    )

    def quote(token: str, amount: int) -> Column:
        part = F.least(F.greatest(F.lit(float(amount)) - F.col(f"before_{token}"), F.lit(0.0)), F.col(f"room_{token}"))
        if token == "a":
            paid = part * F.col("top") * F.col("top") / (1 + part * F.col("top") / F.col("size"))
        else:
            paid = part / (F.col("bottom") * (F.col("bottom") + part / F.col("size")))
        sums = [F.when(F.col("price").isNotNull(), F.coalesce(F.sum(F.when(part > 0, c)), F.lit(0.0))) for c in (part, paid)]
        return F.struct(F.lit(token).alias("token_in"), F.lit(amount).cast("bigint").alias("amount_in"), sums[0].alias("amount_used"), sums[1].alias("amount_out"))

    quotes = taken.groupBy("dex", "pool", "price").agg(F.array(*[quote(t, n) for t in "ab" for n in QUOTED]).alias("quotes"))
    return quotes.select("dex", F.col("pool").alias("pool_address"), F.inline("quotes"))
