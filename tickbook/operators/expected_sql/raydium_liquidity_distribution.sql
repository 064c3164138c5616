-- The latest Raydium liquidity curve: running sum of liquidity_net per poolId over tick_index.
WITH active AS (
  {raydium_active_liquidity}
)
SELECT poolId, tick_index,
  CAST(sum(liquidity_net) OVER (PARTITION BY poolId ORDER BY tick_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,0)) AS active_liquidity
FROM active
