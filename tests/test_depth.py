from collections import defaultdict

from tickbook.functions.times import dump_hour
from tickbook.operators import history
from tickbook.sources.tables import Tables


def test_depth_equals_summing_pool_by_pool(spark, sf001):
    t = Tables(spark, sf001)
    mints, number = {r.mint.strip() for r in t.mints.collect()}, lambda x: int(x) if x and x.lstrip("-").isdigit() else None
    runs, want = defaultdict(dict), defaultdict(list)
    for dex, pools in (("orca", history.orca_pool_runs(t.orca_pools_raw)), ("raydium", history.raydium_pool_runs(t.raydium_pools_raw))):
        for r in pools.withColumn("hour", dump_hour("extraction_timestamp")).collect():
            runs[dex, r.hour].setdefault(r.extraction_timestamp, []).append(r)
    for (dex, hour), by_run in runs.items():
        for r in by_run[max(by_run)]:
            for mint, amount in ((r.mint_a, r.amount_a_text), (r.mint_b, r.amount_b_text)):
                if mint in mints:
                    want[mint, hour].append((dex, number(r.liquidity_text), number(amount)))
    total = lambda rows, i, dex=None: (lambda x: sum(x) if x else None)([r[i] for r in rows if r[i] is not None and dex in (None, r[0])])
    found = history.cross_exchange_depth(t.orca_pools_raw, t.raydium_pools_raw, t.mints).collect()
    assert len(found) == len(want) > 0
    for r in found:
        rows = want[r.mint, r.run_hour]
        assert r.pools == len(rows)
        assert (r.liquidity, r.orca_liquidity, r.raydium_liquidity) == tuple(total(rows, 1, d) for d in (None, "orca", "raydium"))
        assert (r.balance, r.orca_balance, r.raydium_balance) == tuple(total(rows, 2, d) for d in (None, "orca", "raydium"))
