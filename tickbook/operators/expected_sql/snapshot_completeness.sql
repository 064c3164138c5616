-- Per exchange and run: pools, tick rows and arrays, distinct positions and duplicated position rows.
WITH
op AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(DISTINCT whirlpool.pubkey) n FROM orca_pools_raw GROUP BY 1),
ot AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(*) n, sum(coalesce(len(tick_arrays), 0)) a FROM orca_ticks_raw GROUP BY 1),
opos AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(DISTINCT pubkey) n, count(*) c FROM orca_positions_raw GROUP BY 1),
odist AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(*) d FROM (SELECT DISTINCT * FROM orca_positions_raw) GROUP BY 1),
rp AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(DISTINCT pool.address) n FROM raydium_pools_raw GROUP BY 1),
rt AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(*) n,
       sum(coalesce(len(json_keys(CAST(tickArrays AS JSON))), 0)) a FROM raydium_ticks_raw GROUP BY 1),
rpos AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(DISTINCT nftMint) n, count(*) c FROM raydium_personal_position_raw GROUP BY 1),
rdist AS (SELECT CAST(extraction_timestamp AS TIMESTAMP) ts, count(*) d FROM (SELECT DISTINCT * FROM raydium_personal_position_raw) GROUP BY 1),
oruns AS (SELECT ts FROM op UNION SELECT ts FROM ot UNION SELECT ts FROM opos),
rruns AS (SELECT ts FROM rp UNION SELECT ts FROM rt UNION SELECT ts FROM rpos)
SELECT 'orca' AS dex, u.ts AS extraction_timestamp, coalesce(op.n, 0) AS pools, coalesce(ot.n, 0) AS tick_rows,
  coalesce(ot.a, 0) AS tick_arrays, coalesce(opos.n, 0) AS positions, coalesce(opos.c, 0) - coalesce(odist.d, 0) AS duplicate_rows
FROM oruns u LEFT JOIN op USING (ts) LEFT JOIN ot USING (ts) LEFT JOIN opos USING (ts) LEFT JOIN odist USING (ts)
WHERE u.ts IS NOT NULL
UNION ALL
SELECT 'raydium', u.ts, coalesce(rp.n, 0), coalesce(rt.n, 0), coalesce(rt.a, 0), coalesce(rpos.n, 0),
  coalesce(rpos.c, 0) - coalesce(rdist.d, 0)
FROM rruns u LEFT JOIN rp USING (ts) LEFT JOIN rt USING (ts) LEFT JOIN rpos USING (ts) LEFT JOIN rdist USING (ts)
WHERE u.ts IS NOT NULL
