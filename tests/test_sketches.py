"""Sketch-based queries against exact answers computed in DuckDB."""

import os

import pytest

from tests.oracle import duck
from tickbook.plans import runners


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_positions_within_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = duck(root, "SELECT whirlpool, count(DISTINCT pubkey) AS n FROM orca_positions_raw GROUP BY whirlpool")
    want = {r.whirlpool: r.n for r in exact.itertuples()}
    got = {r.whirlpool: r.distinct_positions for r in runners.run_approx_distinct_positions_per_pool(spark, root).collect()}
    assert set(got) == set(want)
    for pool, n in want.items():
        if n < 100:
            assert got[pool] == n, pool
        else:
            assert abs(got[pool] - n) <= 0.05 * n, pool


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_width_quantiles_rank_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    widths = duck(
        root,
        """
        WITH latest AS (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) AS m FROM orca_positions_raw)
        SELECT DISTINCT ON (pubkey) whirlpool, tick_upper_index - tick_lower_index AS w
        FROM orca_positions_raw, latest WHERE CAST(extraction_timestamp AS TIMESTAMP) = latest.m
        """,
    )
    by_pool = {}
    for r in widths.itertuples():
        by_pool.setdefault(r.whirlpool, []).append(r.w)
    rows = runners.run_approx_range_width_quantiles(spark, root).collect()
    assert {r.whirlpool for r in rows} == set(by_pool)
    for r in rows:
        ws = sorted(by_pool[r.whirlpool])
        n = len(ws)
        assert r.positions == n
        for q, got in ((0.5, r.p50_width), (0.9, r.p90_width)):
            nearest = ws[max(0, -(-int(q * n * 1000) // 1000) - 1)]
            if n < 100:
                assert got == nearest, (r.whirlpool, q)
            else:
                lo = sum(1 for w in ws if w < got)
                hi = sum(1 for w in ws if w <= got)
                target = q * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.whirlpool, q)


def test_merged_run_sketches_equal_one_sketch(spark, data_root):
    from pyspark.sql import functions as F

    from tickbook.operators.stats import HLL_LG_K, distinct_from_sketches, position_sketches_by_run
    from tickbook.sources.tables import Tables

    raw = Tables(spark, os.path.join(data_root, "sf0.01")).orca_positions_raw
    merged = {r.whirlpool: r.distinct_positions for r in distinct_from_sketches(position_sketches_by_run(raw)).collect()}
    direct = {
        r.whirlpool: r.n
        for r in raw.groupBy("whirlpool").agg(F.hll_sketch_estimate(F.hll_sketch_agg("pubkey", HLL_LG_K)).alias("n")).collect()
    }
    assert merged == direct
