-- Raydium protocol positions against the sum of distinct personal positions on the same range and run.
WITH p AS (
  SELECT poolId, tickLowerIndex, tickUpperIndex, CAST(extraction_timestamp AS TIMESTAMP) AS ts,
    CASE WHEN regexp_full_match(liquidity, '[+-]?[0-9]+') THEN CAST(liquidity AS DECIMAL(38,0)) END AS liq
  FROM (SELECT DISTINCT * FROM raydium_pools_positions_raw)
),
q AS (
  SELECT poolId, tickLowerIndex, tickUpperIndex, ts,
    CASE WHEN regexp_full_match(liquidity, '[+-]?[0-9]+') THEN CAST(liquidity AS DECIMAL(38,0)) END AS liq
  FROM (SELECT DISTINCT ON (nftMint, CAST(extraction_timestamp AS TIMESTAMP)) *, CAST(extraction_timestamp AS TIMESTAMP) AS ts
        FROM raydium_personal_position_raw)
),
pa AS (SELECT poolId, tickLowerIndex, tickUpperIndex, ts, sum(liq) AS s FROM p GROUP BY ALL),
qa AS (SELECT poolId, tickLowerIndex, tickUpperIndex, ts, sum(liq) AS s FROM q GROUP BY ALL)
SELECT coalesce(pa.poolId, qa.poolId) AS poolId, coalesce(pa.tickLowerIndex, qa.tickLowerIndex) AS tickLowerIndex,
  coalesce(pa.tickUpperIndex, qa.tickUpperIndex) AS tickUpperIndex, coalesce(pa.ts, qa.ts) AS extraction_timestamp,
  CAST(pa.s AS DECIMAL(38,0)) AS protocol_liquidity, CAST(qa.s AS DECIMAL(38,0)) AS personal_liquidity,
  coalesce(pa.s = qa.s, false) AS matches
FROM pa FULL OUTER JOIN qa
  ON pa.poolId = qa.poolId AND pa.tickLowerIndex = qa.tickLowerIndex AND pa.tickUpperIndex = qa.tickUpperIndex AND pa.ts = qa.ts
