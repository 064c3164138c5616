-- Liquidity in effect at each latest-run pool's current tick and its range within 1,000 ticks either side.
WITH oc AS ({orca_liquidity_distribution}),
rc AS (SELECT poolId AS pool, tick_index, active_liquidity FROM ({raydium_liquidity_distribution})),
orun AS ({orca_pool_runs}),
op AS (SELECT pool_address, tick_current_index FROM orun WHERE ts = (SELECT max(ts) FROM orun)),
rrun AS (
  SELECT * FROM (
    SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, TRY_CAST("timestamp" AS TIMESTAMP) AS fetched,
      currentTick AS tick_current_index, tokenVault0.amount AS v0
    FROM raydium_pools_raw
  ) QUALIFY row_number() OVER (PARTITION BY pool_address, ts ORDER BY fetched DESC NULLS LAST, TRY_CAST(v0 AS DOUBLE) NULLS FIRST, v0 NULLS FIRST) = 1
),
rp AS (SELECT pool_address, tick_current_index FROM rrun WHERE ts = (SELECT max(ts) FROM rrun)),
pts AS (
  SELECT 'orca' AS dex, p.pool_address, p.tick_current_index, c.tick_index, c.active_liquidity
  FROM op p LEFT JOIN oc c ON c.pool = p.pool_address AND c.tick_index IS NOT NULL
  UNION ALL
  SELECT 'raydium', p.pool_address, p.tick_current_index, c.tick_index, c.active_liquidity
  FROM rp p LEFT JOIN rc c ON c.pool = p.pool_address
),
agg AS (
  SELECT dex, pool_address, any_value(tick_current_index) AS tick_current_index,
    CASE WHEN count(tick_index) > 0 AND min(tick_index) > any_value(tick_current_index) THEN 0
      ELSE arg_max(active_liquidity, tick_index) FILTER (WHERE tick_index <= tick_current_index) END AS at_current,
    CASE WHEN count(tick_index) > 0 AND min(tick_index) > any_value(tick_current_index) - 1000 THEN 0
      ELSE arg_max(active_liquidity, tick_index) FILTER (WHERE tick_index <= tick_current_index - 1000) END AS at_edge,
    min(active_liquidity) FILTER (WHERE tick_index > tick_current_index - 1000 AND tick_index <= tick_current_index + 1000) AS min_in,
    max(active_liquidity) FILTER (WHERE tick_index > tick_current_index - 1000 AND tick_index <= tick_current_index + 1000) AS max_in
  FROM pts GROUP BY dex, pool_address
)
SELECT dex, pool_address, tick_current_index, CAST(at_current AS DECIMAL(38,0)) AS liquidity_at_current,
  CAST(CASE WHEN at_edge IS NULL THEN min_in WHEN min_in IS NULL THEN at_edge ELSE least(at_edge, min_in) END AS DECIMAL(38,0)) AS min_liquidity_near,
  CAST(CASE WHEN at_edge IS NULL THEN max_in WHEN max_in IS NULL THEN at_edge ELSE greatest(at_edge, max_in) END AS DECIMAL(38,0)) AS max_liquidity_near,
  1000 AS ticks_each_side
FROM agg
