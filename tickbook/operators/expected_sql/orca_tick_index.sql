-- Every Orca slot with the spacing of its pool in the same run and its tick index.
WITH f AS ({flatten_orca_ticks}),
spacing AS (
  SELECT whirlpool.pubkey AS pool, CAST(extraction_timestamp AS TIMESTAMP) AS ts, min(whirlpool.tick_spacing) AS sp
  FROM orca_pools_raw GROUP BY ALL
)
SELECT f.pool, f.startindex, f.slot_index_1_based, s.sp AS tick_spacing,
  CAST(f.startindex + (f.slot_index_1_based - 1) * s.sp AS INTEGER) AS tick_index,
  f.initialized, f.liquidity_net, f.liquidity_gross, f.extraction_timestamp
FROM f LEFT JOIN spacing s ON f.pool = s.pool AND f.extraction_timestamp = s.ts
