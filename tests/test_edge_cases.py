"""Hand-built pools, ticks and positions for the model rules.

All rows here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from tickbook.operators import bitmap, reconcile
from tickbook.sources.schemas import ORCA_POOLS_RAW, ORCA_TICKS_RAW, RAYDIUM_TICKS_RAW, ORCA_POSITIONS_RAW

POOLS_DDL = " ".join(ORCA_POOLS_RAW.split())
TICKS_DDL = " ".join(ORCA_TICKS_RAW.split())


def slot(initialized, net, gross="0"):
    return (initialized, net, gross, "0", "0", ["0", "0", "0"])


def empty_slot():
    return slot(False, "0")


def pool_row(pool, ts, spacing, token="T1", liquidity="0", tick=0):
    wp = (pool, token, "cfg", [255], spacing, [spacing, 0], 300, 1300, liquidity, "1", tick, "0", "0",
          "MA", "VA", "0", "MB", "VB", "0", 0, [])
    vault = ("M", "O", "100", None, False, "0", None)
    return (wp, vault, vault, ts)


def ticks_row(pool, ts, arrays):
    """arrays: list of (start, {slot_index: slot})."""
    out = []
    for start, slots in arrays:
        out.append((f"arr{start}", start, [slots.get(i, empty_slot()) for i in range(88)], pool))
    return (pool, out, ts)


TS1 = "2026-11-02 01:00:00"
TS2 = "2026-11-02 02:00:00.5"


START = -440


def idx(t):
    """Slot of tick ``t`` in the array starting at -440 with spacing 10 (ticks -440 .. 430)."""
    return (t - START) // 10


def basic_ticks(ts):
    # Positions [-20, 10) of 100 and [0, 30) of 50, spacing 10.
    slots = {idx(-20): slot(True, "100", "100"), idx(0): slot(True, "50", "50"), idx(10): slot(True, "-100", "100"),
             idx(30): slot(True, "-50", "50")}
    return ticks_row("P", ts, [(START, slots)])


def raydium_ticks(spark, envelopes, ts=TS2):
    text = json.dumps({e["address"]: e for e in envelopes})
    return spark.createDataFrame([("P", text, ts), ("P2", "{}", ts)], " ".join(RAYDIUM_TICKS_RAW.split()))


def env(addr, pool, start, slots):
    return {"address": addr, "parsed": {"name": "TickArrayState", "type": "account",
            "data": {"poolId": pool, "startTickIndex": start, "ticks": slots}}, "program": "raydium_amm_v3", "space": 10240}


def test_array_start_floors_once(spark):
    df = spark.createDataFrame([(t,) for t in (-61, -60, -1, 0, 59)], "t int")
    got = [r[0] for r in df.select(bitmap.array_start(F.col("t"), F.lit(1))).collect()]
    assert got == [-120, -60, -60, 0, 0]


def test_bitmap_edges(spark):
    words = ["0"] * 16
    words[0] = "1"
    words[7] = str(2**63)
    words[8] = "1"
    words[15] = str(2**63)
    df = spark.createDataFrame([(words,)], "w array<string>")
    bits = df.select(F.explode(bitmap.set_bits(F.col("w"))).alias("b")).collect()
    starts = sorted((r.b - 512) * 60 for r in bits)
    assert starts == [-30720, -60, 0, 30660]


def test_sweep_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    positions = []
    for i in range(300):
        lo = rnd.randrange(-200, 200)
        positions.append(("P" if i % 3 else "Q", f"k{i}", lo, lo + rnd.randrange(1, 120), str(rnd.randrange(1, 10**20))))
    # A duplicate read of one position and a malformed liquidity, both made up.
    positions.append(positions[0])
    positions.append(("P", "bad", -5, 5, "x1"))
    ticks = [(p, t) for p in ("P", "Q") for t in range(-210, 330, 7)]
    pos_df = spark.createDataFrame(
        [(p, "2026-11-02 02:00:00", k, lo, hi, liq) for p, k, lo, hi, liq in positions],
        "pool string, ts string, pubkey string, lower int, upper int, liquidity string",
    ).dropDuplicates(["pubkey"]).select(
        "pool", F.col("ts").cast("timestamp_ntz").alias("ts"), "lower", "upper",
        F.when(F.col("liquidity").rlike("^[0-9]+$"), F.col("liquidity").cast("decimal(38,0)")).alias("liquidity"),
    ).where("liquidity is not null")
    tick_df = spark.createDataFrame(ticks, "pool string, tick_index int").withColumn(
        "ts", F.lit("2026-11-02 02:00:00").cast("timestamp_ntz")
    )
    got = {(r.pool, r.tick_index): int(r.covered) for r in reconcile.position_coverage(pos_df, tick_df).collect()}
    uniq = {k: (p, lo, hi, liq) for p, k, lo, hi, liq in positions}
    for p, t in ticks:
        want = sum(int(liq) for pp, lo, hi, liq in uniq.values() if pp == p and lo <= t < hi and liq.isdigit())
        assert got[(p, t)] == want


def test_running_sum_buckets_match_plain_window(spark):
    from pyspark.sql import Window

    from tickbook.operators.common import running_sum

    rows = [("P", t, None if t % 11 == 0 else t * 3 - 50) for t in range(-9000, 9000, 37)]
    rows += [("Q", None, 5), ("Q", 3, None), ("Q", 4, 6)]
    df = spark.createDataFrame(rows, "g string, t int, v bigint").withColumn("v", F.col("v").cast("decimal(38,0)"))
    got = {(r.g, r.t): r.s for r in running_sum(df, ["g"], "t", "v", "s", bucket_width=256).collect()}
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    keyed = df.where("t is not null").withColumn("s", F.sum("v").over(w))
    want = {(r.g, r.t): r.s for r in keyed.collect()}
    want.update({(r.g, r.t): None for r in df.where("t is null").collect()})
    assert got == want
