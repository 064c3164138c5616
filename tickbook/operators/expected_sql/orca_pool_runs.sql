-- One Orca pool row per pool and run: smallest token on repeats, then the smallest row as a tie-break.
SELECT * FROM (
  SELECT whirlpool.pubkey AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, whirlpool.token AS token,
    whirlpool.tick_current_index AS tick_current_index,
    CASE WHEN regexp_full_match(whirlpool.liquidity, '[+-]?[0-9]+') THEN TRY_CAST(whirlpool.liquidity AS DECIMAL(38,0)) END AS liquidity,
    whirlpool.token_mint_a AS mint_a, whirlpool.token_mint_b AS mint_b,
    token_vault_a_amount.amount AS amount_a, token_vault_b_amount.amount AS amount_b,
    whirlpool.liquidity AS liquidity_text
  FROM orca_pools_raw
) QUALIFY row_number() OVER (
  PARTITION BY pool_address, ts
  ORDER BY token IS NULL, token, tick_current_index NULLS FIRST, liquidity_text NULLS FIRST, mint_a NULLS FIRST,
           mint_b NULLS FIRST, amount_a NULLS FIRST, amount_b NULLS FIRST) = 1
