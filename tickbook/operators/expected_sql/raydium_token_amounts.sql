-- Latest-run Raydium vault balances in whole tokens, one row per pool (latest fetch time on repeats).
WITH latest AS (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) AS m FROM raydium_pools_raw),
rows AS (
  SELECT pool.address AS pool_address, pool.parsed.data.tokenMint0 AS token_a_mint, pool.parsed.data.tokenMint1 AS token_b_mint,
         TRY_CAST(tokenVault0.amount AS DOUBLE) AS token_a_balance, TRY_CAST(tokenVault1.amount AS DOUBLE) AS token_b_balance,
         TRY_CAST("timestamp" AS TIMESTAMP) AS fetched
  FROM raydium_pools_raw, latest WHERE CAST(extraction_timestamp AS TIMESTAMP) = latest.m
)
SELECT pool_address, token_a_mint, token_b_mint, token_a_balance, token_b_balance
FROM rows QUALIFY row_number() OVER (PARTITION BY pool_address ORDER BY fetched DESC NULLS LAST, token_a_balance) = 1
