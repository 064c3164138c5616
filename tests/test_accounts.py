"""Account selection against a brute-force pass over the same rows in Python."""

import os

import pytest

from tickbook.functions.base58 import decode_key, encode_keys
from tickbook.operators import accounts as acc
from tickbook.operators.layouts import PROGRAM_IDS, type_tag
from tickbook.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def frames(spark, data_root, request):
    t = Tables(spark, os.path.join(data_root, request.param))
    return t, t.accounts.toPandas(), t.mints.toPandas()


def brute_discover(accounts, mints, dex, size, offsets):
    wanted = {}
    for m in mints["mint"]:
        if m is None:
            continue
        raw = decode_key(m.strip())
        if raw is not None:
            wanted.setdefault(raw, set()).add(m.strip())
    out = {}
    for r in accounts.itertuples():
        if r.program_id != PROGRAM_IDS[dex] or len(r.data) != size:
            continue
        hits = set()
        for o in offsets:
            hits |= wanted.get(bytes(r.data[o : o + 32]), set())
        if hits:
            out[(r.extraction_timestamp.to_pydatetime(), r.address)] = min(hits)
    return out


@pytest.mark.parametrize("dex,size,offsets", [("orca", 653, (101, 181)), ("raydium", 1544, (73, 105))])
def test_discovery(frames, dex, size, offsets):
    t, accounts, mints = frames
    fn = acc.discover_orca_pools if dex == "orca" else acc.discover_raydium_pools
    got = {(r.extraction_timestamp, r.pool_address): r.token for r in fn(t.accounts, t.mints).collect()}
    assert got == brute_discover(accounts, mints, dex, size, offsets)


def test_positions_for_pools(frames):
    t, accounts, mints = frames
    pools = {}
    for dex, size, offsets in [("orca", 653, (101, 181)), ("raydium", 1544, (73, 105))]:
        for (ts, addr), token in brute_discover(accounts, mints, dex, size, offsets).items():
            hour = ts.replace(minute=0, second=0, microsecond=0)
            key = (dex, hour, addr)
            pools[key] = min(pools.get(key, token), token)
    kinds = [("orca", "Position", 216, 8, "orca_position"), ("raydium", "PersonalPositionState", 281, 41, "personal_position"),
             ("raydium", "ProtocolPositionState", 225, 9, "protocol_position")]
    want = {}
    for r in accounts.itertuples():
        for dex, name, size, off, kind in kinds:
            if r.program_id == PROGRAM_IDS[dex] and len(r.data) == size and bytes(r.data[:8]).hex().upper() == type_tag(name):
                hour = r.extraction_timestamp.to_pydatetime().replace(minute=0, second=0, microsecond=0)
                pool = encode_keys([bytes(r.data[off : off + 32])])[0]
                if (dex, hour, pool) in pools:
                    want[(r.address, hour)] = (kind, pool, pools[(dex, hour, pool)])
    got = {(r.address, r.extraction_hour): (r.kind, r.pool_address, r.token) for r in acc.positions_for_pools(t.accounts, t.mints).collect()}
    assert got == want


def test_filter_accounts_by_pool_key(frames):
    t, accounts, _ = frames
    pool = sorted(a for a, n in zip(accounts.address, accounts.data.map(len)) if n == 653)[0]
    raw = decode_key(pool)
    want = sum(1 for r in accounts.itertuples() if r.program_id == PROGRAM_IDS["orca"] and len(r.data) == 216 and bytes(r.data[8:40]) == raw)
    assert acc.filter_accounts(t.accounts, PROGRAM_IDS["orca"], 216, 8, pool).count() == want


def latest_reads(accounts, dex, size):
    """Per (address, hour): the latest read of that size from the exchange's program."""
    out = {}
    for r in accounts.itertuples():
        if r.program_id == PROGRAM_IDS[dex] and len(r.data) == size:
            ts = r.extraction_timestamp.to_pydatetime()
            k = (r.address, ts.replace(minute=0, second=0, microsecond=0))
            if k not in out or ts > out[k][0]:
                out[k] = (ts, bytes(r.data))
    return out


def test_attach_orca_vaults(spark, frames):
    from tickbook.operators.assembly import attach_orca_vaults

    t, accounts, mints = frames
    tokens = t.token_accounts.toPandas()
    ta = {}
    for r in tokens.itertuples():
        ts = r.extraction_timestamp.to_pydatetime()
        k = (r.address, ts.replace(minute=0, second=0, microsecond=0))
        if k not in ta or ts > ta[k][0]:
            ta[k] = (ts, r)
    discovered = {(addr, ts.replace(minute=0, second=0, microsecond=0)) for (ts, addr) in brute_discover(accounts, mints, "orca", 653, (101, 181))}
    reads = latest_reads(accounts, "orca", 653)
    want = {}
    for pool, hour in discovered:
        data = reads[(pool, hour)][1]
        va, vb = encode_keys([data[133:165], data[213:245]])
        if (va, hour) in ta and (vb, hour) in ta:
            want[(pool, hour)] = (ta[(va, hour)][1].amount, ta[(vb, hour)][1].amount)
    got = {
        (r.pool_address, r.extraction_hour): (r.token_vault_a_amount.amount, r.token_vault_b_amount.amount)
        for r in attach_orca_vaults(t.accounts, t.token_accounts, t.mints).collect()
    }
    assert got == want


def test_nest_orca_tick_arrays(spark, frames):
    from tickbook.operators.assembly import nest_orca_tick_arrays

    t, accounts, mints = frames
    pools = {(addr, ts.replace(minute=0, second=0, microsecond=0)) for (ts, addr) in brute_discover(accounts, mints, "orca", 653, (101, 181))}
    arrays = {}
    for (addr, hour), (_, data) in latest_reads(accounts, "orca", 9988).items():
        if data[:8].hex().upper() != type_tag("TickArray"):
            continue
        pool = encode_keys([data[9956:9988]])[0]
        if (pool, hour) in pools:
            start = int.from_bytes(data[8:12], "little", signed=True)
            arrays.setdefault((pool, hour), []).append((start, addr))
    want = {k: sorted(arrays.get(k, [])) for k in pools}
    pools_df = spark.createDataFrame(sorted(pools), "pool_address string, extraction_hour timestamp_ntz")
    got = {
        (r.pool, r.extraction_hour): [(a.start_tick_index, a.pubkey) for a in r.tick_arrays]
        for r in nest_orca_tick_arrays(t.accounts, pools_df).collect()
    }
    assert got == want
    assert all(len(r.ticks) == len(r.tick_arrays) for r in nest_orca_tick_arrays(t.accounts, pools_df).collect())


def test_nest_raydium_tick_arrays(spark, frames):
    from tickbook.operators.assembly import discovered_pool_reads, nest_raydium_tick_arrays

    t, accounts, mints = frames
    discovered = {(addr, ts.replace(minute=0, second=0, microsecond=0)) for (ts, addr) in brute_discover(accounts, mints, "raydium", 1544, (73, 105))}
    reads = latest_reads(accounts, "raydium", 1544)
    named = {}
    for pool, hour in discovered:
        data = reads[(pool, hour)][1]
        spacing = int.from_bytes(data[235:237], "little")
        words = [int.from_bytes(data[904 + 8 * j : 912 + 8 * j], "little") for j in range(16)]
        named[(pool, hour)] = {(64 * j + b - 512) * 60 * spacing for j, w in enumerate(words) for b in range(64) if w >> b & 1}
    want = {k: {} for k in discovered}
    for (addr, hour), (_, data) in latest_reads(accounts, "raydium", 10240).items():
        if data[:8].hex().upper() != type_tag("TickArrayState"):
            continue
        pool = encode_keys([data[8:40]])[0]
        start = int.from_bytes(data[40:44], "little", signed=True)
        if (pool, hour) in named and start in named[(pool, hour)]:
            want[(pool, hour)][addr] = (addr, pool, start)
    pool_reads = discovered_pool_reads(t.accounts, t.mints, "raydium")
    got = {
        (r.pool, r.extraction_hour): {k: (v.address, v.poolId, v.startTickIndex) for k, v in r.tick_arrays.items()}
        for r in nest_raydium_tick_arrays(t.accounts, pool_reads).collect()
    }
    assert got == want


def test_attach_raydium_vaults(frames):
    from tickbook.operators.assembly import attach_raydium_vaults

    t, accounts, mints = frames
    hour_of = lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    vaults = {}
    for r in sorted(t.token_accounts.collect(), key=lambda r: r.extraction_timestamp):
        vaults[r.address, hour_of(r.extraction_timestamp)] = (r.address, r.amount, r.decimals, r.ui_amount_string)
    reads, want = latest_reads(accounts, "raydium", 1544), {}
    for ts, pool in brute_discover(accounts, mints, "raydium", 1544, (73, 105)):
        data = reads[pool, hour_of(ts)][1]
        found = [vaults.get((v, hour_of(ts))) for v in encode_keys([data[137:169], data[169:201]])]
        if all(found):
            want[pool, hour_of(ts)] = tuple(found)
    got = {
        (r.pool_address, r.extraction_hour): tuple((v.address, v.balance, v.decimals, v.amount) for v in (r.tokenVault0, r.tokenVault1))
        for r in attach_raydium_vaults(t.accounts, t.token_accounts, t.mints).collect()
    }
    assert got == want


def test_attach_bitmap_extension(spark):
    import datetime as dt

    from tickbook.operators.accounts import PROGRAM_IDS
    from tickbook.operators.assembly import attach_bitmap_extension

    # Made-up accounts: pools with one, two and no extension in the first hour, and none in the second.
    keys = {name: bytes([i]) * 32 for i, name in enumerate("abc", 1)}
    names = dict(zip(keys, encode_keys(list(keys.values())), strict=True))
    tag = lambda name: bytes.fromhex(type_tag(name))
    first, second = dt.datetime(2026, 11, 2, 1, 0, 5), dt.datetime(2026, 11, 2, 2, 0, 5)
    rows = [(names[k], PROGRAM_IDS["raydium"], tag("PoolState") + bytes(1536), ts) for k in keys for ts in (first, second)]
    rows += [(ext, PROGRAM_IDS["raydium"], tag("TickArrayBitmapExtension") + keys[k] + bytes(1792), first) for k, ext in (("a", "E1"), ("b", "E3"), ("b", "E2"))]
    accounts = spark.createDataFrame(rows, "address string, program_id string, data binary, extraction_timestamp timestamp_ntz")
    got = {(r.pool_address, r.extraction_hour.hour): r.extension_address for r in attach_bitmap_extension(accounts).collect()}
    assert got == {(names["a"], 1): "E1", (names["b"], 1): "E2", (names["c"], 1): None, **{(names[k], 2): None for k in keys}}
