-- Exact distinct positions per Orca pool over all runs (the estimate's target).
SELECT whirlpool, count(DISTINCT pubkey) AS distinct_positions FROM orca_positions_raw GROUP BY whirlpool
