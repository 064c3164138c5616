-- Both exchanges' newest runs, only when each is strictly newer than its cursor.
WITH newest AS (
  SELECT 'orca' AS dex, max(CAST(extraction_timestamp AS TIMESTAMP)) AS ts FROM orca_pools_raw
  UNION ALL SELECT 'raydium', max(CAST(extraction_timestamp AS TIMESTAMP)) FROM raydium_pools_raw
),
j AS (
  SELECT n.dex, n.ts, (n.ts IS NOT NULL AND (c.c IS NULL OR n.ts > c.c)) AS newer
  FROM newest n LEFT JOIN (SELECT dex, max(extraction_timestamp) AS c FROM cursors GROUP BY dex) c USING (dex)
)
SELECT dex, ts AS extraction_timestamp FROM j WHERE (SELECT count(*) FILTER (WHERE newer) FROM j) = 2
