import json
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tickbook.operators import trading
from tickbook.operators.history import liquidity_curve_history, raydium_pool_runs
from tickbook.plans import runners
from tickbook.sources.tables import Tables

RUN = "timestamp_ntz'2026-01-01 00:00:00'"
HELD = "dex string, position string, pool string, lower int, upper int, liquidity string, checkpoint_a string, owed_a string, checkpoint_b string, owed_b string"
STATES = "dex string, pool string, tick int, growth_a string, growth_b string, price double"


def at_run(spark, rows, schema):
    return spark.createDataFrame(rows, schema).selectExpr("*", f"{RUN} as extraction_timestamp")


def number(text):
    return int(text) if text and text.lstrip("+-").isdigit() else None


def test_volume_is_the_growth_of_the_counters(spark, sf0001):
    from pyspark.sql import functions as F

    pools = Tables(spark, sf0001).raydium_pools_raw
    names = ["swapInAmountToken0", "swapOutAmountToken0", "swapInAmountToken1", "swapOutAmountToken1", "totalFeesToken0", "totalFeesToken1"]
    runs = defaultdict(list)
    for r in raydium_pool_runs(pools, *[F.col(f"pool.parsed.data.{n}").alias(n) for n in names]).collect():
        runs[r.pool_address].append((r.extraction_timestamp, [number(r[n]) for n in names]))
    want = {}
    for pool, history in runs.items():
        before = (None, [None] * 6)
        for run in sorted(history):
            grown = [None if a is None or b is None or b < a else b - a for a, b in zip(before[1], run[1])]
            volumes = [None if None in grown[i:i + 2] else sum(grown[i:i + 2]) for i in (0, 2)]
            want[pool, run[0]] = (before[0], *volumes, *grown[4:])
            before = run
    found = {tuple(r[:2]): tuple(r[2:]) for r in trading.pool_trading_volume(pools).collect()}
    assert found == want and any(None not in w for w in want.values())


def test_amounts_by_side_of_the_price(spark):
    """A million of liquidity from tick 0 to 20000 below, within and above its range, and rows that can't be read."""
    held = [("orca", p, q, 0, 20000, "1000000", "0", "0", "0", "0") for p, q in (("under", "low"), ("in", "mid"), ("over", "high"), ("lost", "none"), ("dark", "blind"))]
    held += held[:1] + [("orca", "text", "mid", 0, 20000, "1.5", "0", "0", "0", "0"), ("orca", "turned", "mid", 5, 5, "7", "0", "0", "0", "0")]
    states = [("orca", q, t, "0", "0", p) for q, t, p in (("low", -5, 0.9), ("mid", 8109, 1.5), ("high", 20000, 3.0), ("blind", 1, None))]
    found = trading.position_token_amounts(at_run(spark, held, HELD), at_run(spark, states, STATES)).collect()
    top = 1.0001**10000
    want = {
        "under": (1e6 * (1 - 1 / top), 0, False), "in": (1e6 * (1 / 1.5 - 1 / top), 5e5, True), "over": (0, 1e6 * (top - 1), False),
        "lost": (None, None, None), "dark": (None, None, True), "text": (None, None, True), "turned": (None, None, False),
    }
    assert len(found) == len(want)
    for r in found:
        for a, b in zip((r.amount_a, r.amount_b, r.in_range), want[r.position]):
            assert a == b if b is None or b is False or b is True else a == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_uncollected_fees_wrap_and_stay_exact(spark):
    """A growth of 3 * 2^64 since a checkpoint that lies before the counter's wrap, on 10^30 of liquidity."""
    unit, size = 2**64, 10**30
    checkpoint = str(2**128 - unit)
    held = [("orca", p, "pool", lower, upper, str(size), checkpoint, "7", "abc", "0") for p, lower, upper in (("in", 0, 20), ("above", 20, 40), ("gap", 0, 30))]
    states = at_run(spark, [("orca", "pool", 10, str(9 * unit), "0", 1.0)], STATES)
    growths = at_run(spark, [("orca", "pool", t, str(g * unit)) for t, g in ((0, 3), (20, 4), (40, 1))], "dex string, pool string, at_tick int, a string")
    growths = growths.selectExpr("dex", "pool", "extraction_timestamp", "at_tick", "struct(a, '0' as b) as outside")
    found = {r.position: (r.fee_a, r.fee_b) for r in trading.position_uncollected_fees(at_run(spark, held, HELD), states, growths).collect()}
    # Within: 9 - 3 - 4 = 2. Above the price: below the range lies 9 - 4, above it 1, so 4 - 1 = 3.
    assert found == {"in": (str(7 + 3 * size), None), "above": (str(7 + 4 * size), None), "gap": (None, None)}


def test_growths_are_those_of_kept_slots(spark, sf0001):
    t = Tables(spark, sf0001)
    want = {}
    for r in t.raydium_ticks_raw.collect():
        for array in json.loads(r.tickArrays).values():
            for s in array["parsed"]["data"]["ticks"]:
                if s.get("initialized") or number(s["liquidityNet"]) or number(s["liquidityGross"]):
                    want["raydium", r.pool, r.extraction_timestamp[:19], s["tick"]] = (s["feeGrowthOutside0X64"], s["feeGrowthOutside1X64"])
    spacing = {(r.whirlpool.pubkey, r.extraction_timestamp): r.whirlpool.tick_spacing for r in t.orca_pools_raw.collect()}
    for r in t.orca_ticks_raw.collect():
        for array in r.tick_arrays:
            for i, s in enumerate(array.ticks or []):
                if (s.initialized or number(s.liquidity_net)) and (r.pool, r.extraction_timestamp) in spacing:
                    tick = array.start_tick_index + i * spacing[r.pool, r.extraction_timestamp]
                    want["orca", r.pool, r.extraction_timestamp[:19], tick] = (s.fee_growth_outside_a, s.fee_growth_outside_b)
    found = trading.tick_growths(t.orca_ticks_raw, t.orca_pools_raw, t.raydium_ticks_raw).collect()
    assert {(r.dex, r.pool, str(r.extraction_timestamp)[:19], r.at_tick): tuple(r.outside) for r in found} == want
    assert len(found) == len(want) > 0


def sell(curve, price, token, amount):
    """Walks a curve of (tick, liquidity) tick by tick."""
    ends = [(math.exp(t * math.log(1.0001) / 2), size) for t, size in sorted(curve)]
    stretches = [(low, high, max(size or 0, 0)) for (low, size), (high, _) in zip(ends, ends[1:])]
    left, paid, at = Fraction(amount), Fraction(0), Fraction(price)
    for low, high, size in reversed(stretches) if token == "a" else stretches:
        start, end = (min(at, Fraction(high)), Fraction(low)) if token == "a" else (max(at, Fraction(low)), Fraction(high))
        if size == 0 or left == 0 or (end >= start if token == "a" else end <= start):
            continue
        room = size * (1 / end - 1 / start) if token == "a" else size * (end - start)
        if room > left:
            end = 1 / (1 / start + left / size) if token == "a" else start + left / size
        left -= min(room, left)
        paid += size * (start - end) if token == "a" else size * (1 / start - 1 / end)
        left, paid = (x.limit_denominator(10**30) for x in (left, paid))
    return float(amount - left), float(paid)


def test_quotes_equal_walking_the_curve(spark, sf0001):
    t = Tables(spark, sf0001)
    curves, newest = defaultdict(list), defaultdict(str)
    states = trading.pool_states(t.orca_pools_raw, t.raydium_pools_raw).collect()
    for r in states:
        newest[r.dex] = max(newest[r.dex], str(r.extraction_timestamp))
    for r in liquidity_curve_history(t.orca_ticks_raw, t.orca_pools_raw, t.raydium_ticks_raw).where("tick_index is not null").collect():
        curves[r.dex, r.pool, str(r.extraction_timestamp)].append((r.tick_index, int(r.active_liquidity or 0)))
    prices = {(r.dex, r.pool): r.price for r in states if str(r.extraction_timestamp) == newest[r.dex]}
    quotes = runners.run_swap_quotes(spark, sf0001).collect()
    assert len(quotes) == 6 * len(prices) > 0
    for r in random.Random(1).sample(quotes, min(60, len(quotes))):
        used, paid = sell(curves[r.dex, r.pool_address, newest[r.dex]], prices[r.dex, r.pool_address], r.token_in, r.amount_in)
        assert r.amount_used == pytest.approx(used, rel=1e-6, abs=1)
        assert r.amount_out == pytest.approx(paid, rel=1e-6, abs=1)
