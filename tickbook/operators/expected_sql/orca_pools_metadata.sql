-- Latest-run Orca pools, one row per pool: smallest token, then the smallest row as a tie-break.
WITH s AS ({stg_orca_pools})
SELECT * FROM s
WHERE extraction_timestamp = (SELECT max(extraction_timestamp) FROM s)
QUALIFY row_number() OVER (
  PARTITION BY pool_address
  ORDER BY pool_token IS NULL, pool_token, whirlpool_bump NULLS FIRST, whirlpools_config NULLS FIRST, token_mint_a NULLS FIRST,
    token_mint_b NULLS FIRST, token_vault_a NULLS FIRST, token_vault_b NULLS FIRST, token_a_amount NULLS FIRST,
    token_b_amount NULLS FIRST, tick_spacing NULLS FIRST, tick_spacing_seed NULLS FIRST, sqrt_price NULLS FIRST,
    liquidity NULLS FIRST, tick_current_index NULLS FIRST) = 1
