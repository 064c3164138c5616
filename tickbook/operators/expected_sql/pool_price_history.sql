-- Price of token B in token A per pool and run: (sqrt_price / 2^64)^2, scaled by mint decimals where known.
WITH o AS (
  SELECT 'orca' AS dex, pool_address, ts, tick_current_index AS tick,
    CASE WHEN regexp_full_match(sq, '[+-]?[0-9]+') THEN TRY_CAST(sq AS DECIMAL(38,0)) END AS sqrt_price,
    CAST(NULL AS INTEGER) AS d0, CAST(NULL AS INTEGER) AS d1
  FROM (
    SELECT whirlpool.pubkey AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, whirlpool.token AS token,
      whirlpool.sqrt_price AS sq, whirlpool.tick_current_index
    FROM orca_pools_raw
  ) QUALIFY row_number() OVER (PARTITION BY pool_address, ts ORDER BY token IS NULL, token, sq NULLS FIRST, tick_current_index NULLS FIRST) = 1
),
r AS (
  SELECT 'raydium' AS dex, pool_address, ts, tick,
    CASE WHEN regexp_full_match(sq, '[+-]?[0-9]+') THEN TRY_CAST(sq AS DECIMAL(38,0)) END AS sqrt_price, d0, d1
  FROM (
    SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, TRY_CAST("timestamp" AS TIMESTAMP) AS fetched,
      pool.parsed.data.sqrtPriceX64 AS sq, currentTick AS tick, pool.parsed.data.mintDecimals0 AS d0, pool.parsed.data.mintDecimals1 AS d1
    FROM raydium_pools_raw
  ) QUALIFY row_number() OVER (PARTITION BY pool_address, ts ORDER BY fetched DESC NULLS LAST, fetched NULLS FIRST, sq NULLS FIRST,
    tick NULLS FIRST, d0 NULLS FIRST, d1 NULLS FIRST) = 1
),
u AS (SELECT * FROM o UNION ALL SELECT * FROM r)
SELECT dex, pool_address, ts AS extraction_timestamp, tick AS tick_current_index, sqrt_price,
  power(CAST(sqrt_price AS DOUBLE) / 18446744073709551616.0, 2) AS price_raw,
  power(CAST(sqrt_price AS DOUBLE) / 18446744073709551616.0, 2) * power(10.0, d0 - d1) AS price
FROM u
