-- The latest Orca liquidity curve: running sum of liquidity_net per pool over tick_index.
WITH active AS (
  {orca_active_liquidity}
)
SELECT pool, tick_index,
  CASE WHEN tick_index IS NOT NULL THEN CAST(sum(liquidity_net) OVER (
    PARTITION BY pool, tick_index IS NULL ORDER BY tick_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) END
  AS active_liquidity
FROM active
