-- One row per set bit of each Raydium pool bitmap per run, with the tick-array start it names.
WITH w AS (
  SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, tickSpacing AS sp,
    unnest(range(16)) AS wi, pool.parsed.data.tickArrayBitmap AS words
  FROM raydium_pools_raw
),
b AS (SELECT pool_address, ts, sp, wi, CAST(words[wi + 1] AS UBIGINT) AS word, unnest(range(64)) AS bi FROM w)
SELECT DISTINCT pool_address, ts AS extraction_timestamp, CAST(wi * 64 + bi AS INTEGER) AS bit,
  CAST((wi * 64 + bi - 512) * 60 * sp AS INTEGER) AS start_tick_index
FROM b WHERE (word >> bi) & 1 = 1
