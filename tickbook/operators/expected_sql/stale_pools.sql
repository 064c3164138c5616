-- Pools seen in some run but absent from their exchange's latest run.
WITH o AS (SELECT whirlpool.pubkey AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts FROM orca_pools_raw),
r AS (SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts FROM raydium_pools_raw)
SELECT 'orca' AS dex, pool_address, max(ts) AS last_seen, count(DISTINCT ts) AS runs_seen FROM o
GROUP BY pool_address HAVING max(ts) < (SELECT max(ts) FROM o)
UNION ALL
SELECT 'raydium', pool_address, max(ts), count(DISTINCT ts) FROM r
GROUP BY pool_address HAVING max(ts) < (SELECT max(ts) FROM r)
