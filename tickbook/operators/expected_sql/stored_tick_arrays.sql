-- Every stored Raydium tick array: pool, run, start and address.
SELECT DISTINCT e->>'$.parsed.data.poolId' AS pool_address, ts AS extraction_timestamp,
  CAST(e->>'$.parsed.data.startTickIndex' AS INTEGER) AS start_tick_index, e->>'$.address' AS tick_array_address
FROM (
  SELECT CAST(extraction_timestamp AS TIMESTAMP) AS ts, unnest(map_values(CAST(CAST(tickArrays AS JSON) AS MAP(VARCHAR, JSON)))) AS e
  FROM raydium_ticks_raw
)
