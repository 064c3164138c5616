-- Run-over-run change of each Orca pool's current tick and liquidity.
WITH p AS ({orca_pool_runs})
SELECT pool_address, ts AS extraction_timestamp,
  lag(ts) OVER w AS prev_extraction_timestamp, tick_current_index,
  CAST(tick_current_index - lag(tick_current_index) OVER w AS INTEGER) AS tick_change, liquidity,
  CAST(liquidity - lag(liquidity) OVER w AS DECIMAL(38,0)) AS liquidity_change
FROM p WINDOW w AS (PARTITION BY pool_address ORDER BY ts)
