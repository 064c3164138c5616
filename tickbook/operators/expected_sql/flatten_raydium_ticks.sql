-- One row per Raydium slot with a tick, from every tick array of every run.
WITH env AS (
  SELECT CAST(extraction_timestamp AS TIMESTAMP) AS ts,
         unnest(map_values(CAST(CAST(tickArrays AS JSON) AS MAP(VARCHAR, JSON)))) AS e
  FROM raydium_ticks_raw
),
slots AS (
  SELECT ts, e->>'$.parsed.data.poolId' AS poolId, CAST(e->>'$.parsed.data.startTickIndex' AS INTEGER) AS startTickIndex,
         unnest(CAST(e->'$.parsed.data.ticks' AS JSON[])) AS s
  FROM env
)
SELECT poolId, startTickIndex, CAST(s->>'$.tick' AS INTEGER) AS tick_index,
  coalesce(CAST(s->>'$.initialized' AS BOOLEAN), false) AS initialized,
  s->>'$.liquidityNet' AS liquidity_net, s->>'$.liquidityGross' AS liquidity_gross, ts AS extraction_timestamp
FROM slots WHERE s->>'$.tick' IS NOT NULL
