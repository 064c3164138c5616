-- Kept Orca tick slots of every run, with tick index from the same run's pool spacing.
WITH arrays AS (
  SELECT pool, CAST(extraction_timestamp AS TIMESTAMP) AS ts, unnest(tick_arrays) AS a FROM orca_ticks_raw
),
slots AS (SELECT pool, ts, a.start_tick_index AS start, unnest(range(len(a.ticks))) AS i, a.ticks AS ticks FROM arrays),
typed AS (
  SELECT DISTINCT pool, ts, start, i, ticks[i + 1].initialized AS initialized,
    CASE WHEN regexp_full_match(ticks[i + 1].liquidity_net, '[+-]?[0-9]+') THEN CAST(ticks[i + 1].liquidity_net AS HUGEINT) END AS net
  FROM slots
),
spacing AS (
  SELECT whirlpool.pubkey AS pool, CAST(extraction_timestamp AS TIMESTAMP) AS ts, min(whirlpool.tick_spacing) AS sp
  FROM orca_pools_raw GROUP BY ALL
)
SELECT t.pool, t.ts, CAST(t.start + t.i * s.sp AS INTEGER) AS tick_index, t.net
FROM typed t LEFT JOIN spacing s ON t.pool = s.pool AND t.ts = s.ts
WHERE t.initialized OR coalesce(t.net <> 0, false)
