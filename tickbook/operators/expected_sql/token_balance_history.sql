-- Vault balances in base units of every pool of both exchanges in every run.
WITH o AS ({orca_pool_runs}),
r AS (
  SELECT * FROM (
    SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, TRY_CAST("timestamp" AS TIMESTAMP) AS fetched,
      pool.parsed.data.tokenMint0 AS mint_a, pool.parsed.data.tokenMint1 AS mint_b,
      tokenVault0.balance AS amount_a, tokenVault1.balance AS amount_b, tokenVault0.amount AS v0, pool.parsed.data.tokenMint0 AS t_mint_a, pool.parsed.data.tokenMint1 AS t_mint_b,
      tokenVault0.balance AS t_bal_a, tokenVault1.balance AS t_bal_b, currentTick AS t_tick, tickSpacing AS t_spacing,
      currentArrayStart AS t_start
    FROM raydium_pools_raw
  ) QUALIFY row_number() OVER (PARTITION BY pool_address, ts ORDER BY fetched DESC NULLS LAST, TRY_CAST(v0 AS DOUBLE) NULLS FIRST, v0 NULLS FIRST, fetched NULLS FIRST, t_mint_a NULLS FIRST, t_mint_b NULLS FIRST, t_bal_a NULLS FIRST,
    t_bal_b NULLS FIRST, v0 NULLS FIRST, t_tick NULLS FIRST, t_spacing NULLS FIRST, t_start NULLS FIRST) = 1
),
u AS (
  SELECT 'orca' AS dex, pool_address, ts, mint_a, mint_b, amount_a, amount_b FROM o
  UNION ALL SELECT 'raydium', pool_address, ts, mint_a, mint_b, amount_a, amount_b FROM r
)
SELECT dex, pool_address, ts AS extraction_timestamp, mint_a, mint_b,
  CASE WHEN regexp_full_match(amount_a, '[+-]?[0-9]+') AND TRY_CAST(amount_a AS HUGEINT) BETWEEN 0 AND 18446744073709551615
       THEN CAST(amount_a AS DECIMAL(20,0)) END AS amount_a,
  CASE WHEN regexp_full_match(amount_b, '[+-]?[0-9]+') AND TRY_CAST(amount_b AS HUGEINT) BETWEEN 0 AND 18446744073709551615
       THEN CAST(amount_b AS DECIMAL(20,0)) END AS amount_b
FROM u
