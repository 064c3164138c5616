-- Latest-run Orca vault balances in base units, one row per pool (smallest token on repeats).
WITH latest AS (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) AS m FROM orca_pools_raw),
rows AS (
  SELECT whirlpool.pubkey AS pool_address, whirlpool.token AS token, whirlpool.token_mint_a AS token_mint_a,
         whirlpool.token_mint_b AS token_mint_b,
         CASE WHEN regexp_full_match(token_vault_a_amount.amount, '[+-]?[0-9]+') THEN TRY_CAST(token_vault_a_amount.amount AS BIGINT) END AS token_a_amount,
         CASE WHEN regexp_full_match(token_vault_b_amount.amount, '[+-]?[0-9]+') THEN TRY_CAST(token_vault_b_amount.amount AS BIGINT) END AS token_b_amount
  FROM orca_pools_raw, latest WHERE CAST(extraction_timestamp AS TIMESTAMP) = latest.m
)
SELECT pool_address, token_mint_a, token_mint_b, token_a_amount, token_b_amount
FROM rows QUALIFY row_number() OVER (PARTITION BY pool_address ORDER BY token) = 1
