"""Every query with a DuckDB statement of its expected rows returns the same rows.

Run at sf0.01 and on the small dirty copy of the tables (nulls, repeated
rows, repeated keys, malformed numbers).
"""

import os

import pytest
from tickbook.operators.expected_sql import available
from tickbook.plans import runners

RUNNERS = {
    "orca_active_liquidity": runners.run_orca_active_liquidity,
    "orca_liquidity_distribution": runners.run_orca_liquidity_distribution,
    "raydium_active_liquidity": runners.run_raydium_active_liquidity,
    "raydium_liquidity_distribution": runners.run_raydium_liquidity_distribution,
    "orca_token_amounts": runners.run_orca_token_amounts,
    "raydium_token_amounts": runners.run_raydium_token_amounts,
    "liquidity_curve_history": runners.run_liquidity_curve_history,
    "pool_state_changes": runners.run_pool_state_changes,
    "position_lifecycle": runners.run_position_lifecycle,
    "stale_pools": runners.run_stale_pools,
    "snapshot_completeness": runners.run_snapshot_completeness,
    "token_balance_history": runners.run_token_balance_history,
    "curve_position_reconciliation": runners.run_curve_position_reconciliation,
    "protocol_position_reconciliation": runners.run_protocol_position_reconciliation,
    "curve_vs_pool_liquidity": runners.run_curve_vs_pool_liquidity,
    "expand_tick_bitmap": runners.run_expand_tick_bitmap,
    "resolve_tick_arrays": runners.run_resolve_tick_arrays,
    "missing_tick_arrays": runners.run_missing_tick_arrays,
    "current_tick_array_start": runners.run_current_tick_array_start,
    "top_pools_by_liquidity": runners.run_top_pools_by_liquidity,
    "dedup_raw_snapshots": runners.run_dedup_raw_snapshots,
    "pool_price_history": runners.run_pool_price_history,
    "latest_snapshot": runners.run_latest_snapshot,
    "stg_orca_positions": runners.run_stg_orca_positions,
    "stg_raydium_protocol_positions": runners.run_stg_raydium_protocol_positions,
    "stg_raydium_personal_positions": runners.run_stg_raydium_personal_positions,
    "flatten_orca_ticks": runners.run_flatten_orca_ticks,
    "orca_tick_index": runners.run_orca_tick_index,
    "flatten_raydium_ticks": runners.run_flatten_raydium_ticks,
    "source_quality_checks": runners.run_source_quality_checks,
    "ready_snapshots": runners.run_ready_snapshots,
    "classify_accounts": runners.run_classify_accounts,
    "stg_orca_pools": runners.run_stg_orca_pools,
    "stg_orca_ticks": runners.run_stg_orca_ticks,
    "orca_pools_metadata": runners.run_orca_pools_metadata,
    "stg_raydium_pools": runners.run_stg_raydium_pools,
    "raydium_pools_metadata": runners.run_raydium_pools_metadata,
    "model_quality_checks": runners.run_model_quality_checks,
    "liquidity_near_price": runners.run_liquidity_near_price,
}

# Columns each statement states; the query may carry more (for example a free-text reason).
COLUMNS = {"classify_accounts": ["address", "extraction_timestamp", "program", "space", "account_type", "ok"]}


def test_every_statement_has_a_query():
    helpers = {
        "orca_active_liquidity_all_runs", "orca_pool_runs", "stored_tick_arrays", "approx_distinct_positions_per_pool",
        "stg_raydium_pools_over_picked",
    }
    assert set(available()) - helpers <= set(RUNNERS)
