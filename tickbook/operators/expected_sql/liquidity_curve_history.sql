-- Curves of both exchanges for every run: running sum of liquidity_net per pool and run.
WITH o AS ({orca_active_liquidity_all_runs}),
r_env AS (
  SELECT CAST(extraction_timestamp AS TIMESTAMP) AS ts,
         unnest(map_values(CAST(CAST(tickArrays AS JSON) AS MAP(VARCHAR, JSON)))) AS e
  FROM raydium_ticks_raw
),
r_slots AS (SELECT ts, e->>'$.parsed.data.poolId' AS pool, unnest(CAST(e->'$.parsed.data.ticks' AS JSON[])) AS s FROM r_env),
r AS (
  SELECT DISTINCT pool, ts, CAST(s->>'$.tick' AS INTEGER) AS tick_index,
    coalesce(CAST(s->>'$.initialized' AS BOOLEAN), false) AS initialized,
    CASE WHEN regexp_full_match(s->>'$.liquidityNet', '[+-]?[0-9]+') THEN CAST(s->>'$.liquidityNet' AS HUGEINT) END AS net,
    CASE WHEN regexp_full_match(s->>'$.liquidityGross', '[+-]?[0-9]+') THEN CAST(s->>'$.liquidityGross' AS HUGEINT) END AS gross
  FROM r_slots WHERE s->>'$.tick' IS NOT NULL
)
SELECT 'orca' AS dex, pool, ts AS extraction_timestamp, tick_index,
  CASE WHEN tick_index IS NOT NULL THEN CAST(sum(net) OVER (PARTITION BY pool, ts, tick_index IS NULL ORDER BY tick_index
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) END AS active_liquidity
FROM o
UNION ALL
SELECT 'raydium', pool, ts, tick_index,
  CAST(sum(net) OVER (PARTITION BY pool, ts ORDER BY tick_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0))
FROM r WHERE initialized OR coalesce(net <> 0, false) OR coalesce(gross <> 0, false)
