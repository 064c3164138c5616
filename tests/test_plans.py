"""Plan shape of the model queries: JVM-only, pruned scans, one pass per heavy input."""

import contextlib
import io
import os

import pytest

from tickbook.operators import silver
from tickbook.sources.tables import Tables


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_positions_scan_is_pruned(tables):
    from tickbook.operators.history import position_lifecycle

    text = plan_text(position_lifecycle(tables.orca_positions_raw))
    schemas = [line.strip() for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("fee_growth" not in s and "reward_infos" not in s for s in schemas)


def test_newest_run_probe_reads_one_leaf(tables):
    text = plan_text(silver.orca_active_liquidity(tables.orca_ticks_raw, tables.orca_pools_raw))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any(s.strip().endswith("struct<tick_arrays:array<struct<start_tick_index:int>>,extraction_timestamp:string>") for s in schemas)
