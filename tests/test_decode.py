"""Decoders against accounts packed byte by byte with known values."""

import datetime as dt
import hashlib
import struct

import pytest

from tickbook.functions.base58 import encode_keys
from tickbook.operators import decode
from tickbook.operators.layouts import ACCOUNT_TYPES, type_tag

TS = dt.datetime(2026, 11, 2, 5, 0, 1)


def tag(name):
    return hashlib.sha256(f"account:{name}".encode()).digest()[:8]


def key(n):
    return hashlib.sha256(f"key{n}".encode()).digest()


def u128(v):
    return v.to_bytes(16, "little", signed=False)


def i128(v):
    return v.to_bytes(16, "little", signed=True)


def accounts_df(spark, rows):
    return spark.createDataFrame(
        [(f"addr{i}", "prog", data, TS) for i, data in enumerate(rows)],
        "address string, program_id string, data binary, extraction_timestamp timestamp_ntz",
    )


def test_tags_are_sha256_prefixes():
    assert type_tag("Whirlpool") == hashlib.sha256(b"account:Whirlpool").hexdigest()[:16].upper()


EXTREME_NETS = [0, 1, -1, 2**127 - 1, -(2**127), -(2**64), -(2**64) + 1, 10**37, -(10**37), 12345678901234567890123]
EXTREME_U128 = [0, 1, 2**64 - 1, 2**64, 2**128 - 1, 10**38 + 7]


def orca_tick_array(start, nets, grosses, pool):
    body = struct.pack("<i", start)
    for i in range(88):
        net = nets[i % len(nets)]
        gross = grosses[i % len(grosses)]
        body += struct.pack("<B", 1 if i % 3 == 0 else 0) + i128(net) + u128(gross)
        body += u128(gross) + u128(i) + u128(2**128 - 1) + u128(0) + u128(7)
    body += pool
    data = tag("TickArray") + body
    assert len(data) == ACCOUNT_TYPES["orca"]["TickArray"][1]
    return data


def test_orca_tick_array_extremes(spark):
    pool = key(1)
    data = orca_tick_array(-5632, EXTREME_NETS, EXTREME_U128, pool)
    row = decode.decode_orca_tick_arrays(accounts_df(spark, [data])).collect()[0]
    assert row.start_tick_index == -5632
    assert row.whirlpool == encode_keys([pool])[0]
    assert len(row.ticks) == 88
    for i, slot in enumerate(row.ticks):
        assert slot.initialized == (i % 3 == 0)
        assert slot.liquidity_net == str(EXTREME_NETS[i % len(EXTREME_NETS)])
        assert slot.liquidity_gross == str(EXTREME_U128[i % len(EXTREME_U128)])
        assert slot.fee_growth_outside_b == str(i)
        assert slot.reward_growths_outside == [str(2**128 - 1), "0", "7"]


def test_orca_position_fields(spark):
    body = key(2) + key(3) + u128(2**100 + 5) + struct.pack("<ii", -443584, 443584)
    body += u128(11) + struct.pack("<Q", 2**64 - 1) + u128(12) + struct.pack("<Q", 13)
    for r in range(3):
        body += u128(100 + r) + struct.pack("<Q", 200 + r)
    data = tag("Position") + body
    assert len(data) == 216
    row = decode.decode_orca_positions(accounts_df(spark, [data])).collect()[0]
    assert row.whirlpool == encode_keys([key(2)])[0]
    assert row.position_mint == encode_keys([key(3)])[0]
    assert row.liquidity == str(2**100 + 5)
    assert (row.tick_lower_index, row.tick_upper_index) == (-443584, 443584)
    assert row.fee_owed_a == str(2**64 - 1)
    assert [r.amount_owed for r in row.reward_infos] == ["200", "201", "202"]


def test_raydium_pool_fields(spark):
    parts = [struct.pack("<B", 254)] + [key(10 + i) for i in range(7)]
    parts += [struct.pack("<BBH", 9, 6, 60), u128(2**127), u128(79226673515401279992447579055), struct.pack("<i", -1)]
    parts += [struct.pack("<HH", 3, 4), u128(5), u128(6), struct.pack("<QQ", 7, 8)]
    parts += [u128(9), u128(10), u128(11), u128(12), struct.pack("<B", 1), bytes(7)]
    for r in range(3):
        parts += [struct.pack("<BQQQ", r, 1, 2, 3), u128(4), struct.pack("<QQ", 5, 6), key(20), key(21), key(22), u128(2**128 - 1)]
    bitmap = [0] * 16
    bitmap[0], bitmap[15] = 1, 2**63
    parts += [struct.pack("<16Q", *bitmap), struct.pack("<6Q", 1, 2, 3, 4, 5, 6), struct.pack("<QQ", 1700000000, 800)]
    parts += [struct.pack("<24Q", *range(24)), struct.pack("<32Q", *range(32))]
    data = tag("PoolState") + b"".join(parts)
    assert len(data) == 1544
    row = decode.decode_raydium_pools(accounts_df(spark, [data])).collect()[0]
    assert row.tokenMint0 == encode_keys([key(12)])[0]
    assert row.tokenVault1 == encode_keys([key(15)])[0]
    assert (row.mintDecimals0, row.mintDecimals1, row.tickSpacing, row.tickCurrent) == (9, 6, 60, -1)
    assert row.liquidity == str(2**127)
    assert row.sqrtPriceX64 == "79226673515401279992447579055"
    assert (row.swapInAmountToken0, row.swapOutAmountToken1, row.swapInAmountToken1, row.swapOutAmountToken0) == ("9", "10", "11", "12")
    assert row.padding == [0] * 7
    assert row.rewardInfos[2]["rewardState"] == "2"
    assert row.rewardInfos[0]["rewardGrowthGlobalX64"] == str(2**128 - 1)
    assert row.tickArrayBitmap[0] == "1" and row.tickArrayBitmap[15] == str(2**63)
    assert row.openTime == "1700000000" and row.recentEpoch == "800"
    assert row.padding2[31] == "31"


@pytest.mark.parametrize("bad", ["unknown", "truncated"])
def test_classification_rejects(spark, bad):
    from pyspark.sql import functions as F

    from tickbook.operators.accounts import classify_accounts
    from tickbook.operators.layouts import PROGRAM_IDS

    good = tag("PersonalPositionState") + bytes(281 - 8)
    wrong = (b"\x01" * 8 + bytes(273)) if bad == "unknown" else good[:200]
    df = accounts_df(spark, [good, wrong]).withColumn("program_id", F.lit(PROGRAM_IDS["raydium"]))
    rows = {r.address: r for r in classify_accounts(df, "raydium").collect()}
    assert rows["addr0"].account_type == "PersonalPositionState" and rows["addr0"].ok and rows["addr0"].error is None
    assert rows["addr1"].account_type is None and not rows["addr1"].ok and rows["addr1"].error


def test_whirlpool_fields(spark):
    body = key(30) + struct.pack("<BH", 255, 64) + bytes([64, 0]) + struct.pack("<HH", 3000, 1300)
    body += u128(2**90) + u128(79226673515401279992447579055) + struct.pack("<i", -443636)
    body += struct.pack("<QQ", 5, 2**64 - 1)
    body += key(31) + key(32) + u128(2**128 - 1) + key(33) + key(34) + u128(0) + struct.pack("<Q", 1793577629)
    for r in range(3):
        body += key(40 + r) + key(50 + r) + key(60 + r) + u128(r) + u128(2**127 + r)
    data = tag("Whirlpool") + body
    assert len(data) == 653
    row = decode.decode_orca_pools(accounts_df(spark, [data])).collect()[0]
    assert row.whirlpools_config == encode_keys([key(30)])[0]
    assert (row.whirlpool_bump, row.tick_spacing, row.tick_spacing_seed) == ([255], 64, [64, 0])
    assert (row.fee_rate, row.protocol_fee_rate, row.tick_current_index) == (3000, 1300, -443636)
    assert row.liquidity == str(2**90) and row.sqrt_price == "79226673515401279992447579055"
    assert row.protocol_fee_owed_b == str(2**64 - 1)
    assert row.token_mint_a == encode_keys([key(31)])[0] and row.token_vault_b == encode_keys([key(34)])[0]
    assert row.fee_growth_global_a == str(2**128 - 1)
    assert row.reward_last_updated_timestamp == 1793577629
    assert row.reward_infos[2].authority == encode_keys([key(62)])[0]
    assert row.reward_infos[1].growth_global_x64 == str(2**127 + 1)


def test_raydium_positions(spark):
    personal = struct.pack("<B", 7) + key(70) + key(71) + struct.pack("<ii", -100, 200) + u128(123) + u128(1) + u128(2)
    personal += struct.pack("<QQ", 3, 4)
    for r in range(3):
        personal += u128(10 + r) + struct.pack("<Q", 20 + r)
    personal += bytes(64)
    protocol = struct.pack("<B", 7) + key(72) + struct.pack("<ii", -60, 60) + u128(2**100) + u128(5) + u128(6)
    protocol += struct.pack("<QQ", 7, 8) + u128(9) + u128(10) + u128(11) + bytes(64)
    p_row = decode.decode_raydium_personal_positions(accounts_df(spark, [tag("PersonalPositionState") + personal])).collect()[0]
    assert p_row.nftMint == encode_keys([key(70)])[0] and p_row.poolId == encode_keys([key(71)])[0]
    assert (p_row.tickLowerIndex, p_row.tickUpperIndex, p_row.liquidity) == (-100, 200, "123")
    assert [r.rewardAmountOwed for r in p_row.rewardInfos] == ["20", "21", "22"]
    q_row = decode.decode_raydium_protocol_positions(accounts_df(spark, [tag("ProtocolPositionState") + protocol])).collect()[0]
    assert q_row.poolId == encode_keys([key(72)])[0]
    assert (q_row.tickLowerIndex, q_row.tickUpperIndex, q_row.liquidity) == (-60, 60, str(2**100))
    assert q_row.rewardGrowthInside == ["9", "10", "11"] and q_row.tokenFeesOwed1 == "8"


def test_raydium_tick_array_and_extension(spark):
    body = key(80) + struct.pack("<i", -3600)
    for i in range(60):
        tick = -3600 + 60 * i if i % 7 == 0 else 0
        net = EXTREME_NETS[i % len(EXTREME_NETS)] if tick else 0
        body += struct.pack("<i", tick) + i128(net) + u128(abs(net)) + u128(0) + u128(0) + u128(1) + u128(2) + u128(3) + bytes(52)
    body += bytes(116)
    data = tag("TickArrayState") + body
    assert len(data) == 10240
    row = decode.decode_raydium_tick_arrays(accounts_df(spark, [data])).collect()[0]
    assert row.poolId == encode_keys([key(80)])[0] and row.startTickIndex == -3600 and len(row.ticks) == 60
    for i, s in enumerate(row.ticks):
        assert s.initialized is False
        if i % 7 == 0:
            assert s.tick == -3600 + 60 * i and s.liquidityNet == str(EXTREME_NETS[i % len(EXTREME_NETS)])
        else:
            assert s.tick == 0 and s.liquidityNet == "0"
        assert s.rewardGrowthsOutsideX64 == ["1", "2", "3"]
    words = [[(r * 8 + c) * (2**60) % (2**64) for c in range(8)] for r in range(14)]
    ext = key(81) + b"".join(struct.pack("<8Q", *w) for w in words) + b"".join(struct.pack("<8Q", *w[::-1]) for w in words)
    data = tag("TickArrayBitmapExtension") + ext
    assert len(data) == 1832
    e = decode.decode_raydium_bitmap_extensions(accounts_df(spark, [data])).collect()[0]
    assert e.poolId == encode_keys([key(81)])[0]
    assert e.positiveTickArrayBitmap == [[str(x) for x in w] for w in words]
    assert e.negativeTickArrayBitmap == [[str(x) for x in w[::-1]] for w in words]
