-- Starts found on one side only, within runs where the pool has a pool row.
WITH b AS (SELECT DISTINCT pool_address, extraction_timestamp, start_tick_index FROM ({expand_tick_bitmap})),
s AS (
  SELECT DISTINCT s.pool_address, s.extraction_timestamp, s.start_tick_index FROM ({stored_tick_arrays}) s
  WHERE EXISTS (SELECT 1 FROM raydium_pools_raw r WHERE r.pool.address = s.pool_address
                AND CAST(r.extraction_timestamp AS TIMESTAMP) = s.extraction_timestamp)
)
SELECT pool_address, extraction_timestamp, start_tick_index, 'missing' AS issue FROM (SELECT * FROM b EXCEPT SELECT * FROM s)
UNION ALL
SELECT pool_address, extraction_timestamp, start_tick_index, 'unlisted' FROM (SELECT * FROM s EXCEPT SELECT * FROM b)
