-- Latest-run Raydium pools in the 39 published columns: latest fetch time, then smallest vault-0 amount.
WITH s AS (
  SELECT *, TRY_CAST(fetched_text AS TIMESTAMP) AS fetched FROM (
    SELECT r.*, r."timestamp" AS fetched_text, tokenVault0.amount AS v0 FROM raydium_pools_raw r
  )
),
latest AS (SELECT * FROM s WHERE CAST(extraction_timestamp AS TIMESTAMP) = (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) FROM s)),
picked AS (
  SELECT * EXCLUDE (fetched_text, fetched, v0) FROM latest
  QUALIFY row_number() OVER (PARTITION BY pool.address ORDER BY fetched DESC NULLS LAST, TRY_CAST(v0 AS DOUBLE) NULLS FIRST, v0 NULLS FIRST) = 1
),
flat AS (
  SELECT * FROM ({stg_raydium_pools_over_picked})
)
SELECT pool_address, program, owner, observation_key, open_time, status, token_mint_0, token_mint_1, token_vault_0, token_vault_1,
  mint_decimals_0, mint_decimals_1, token_vault_0_amount, token_vault_1_amount, token_vault_0_balance, token_vault_1_balance,
  swap_in_amount_token_0, swap_in_amount_token_1, swap_out_amount_token_0, swap_out_amount_token_1, fee_growth_global_0_x64,
  fee_growth_global_1_x64, fund_fees_token_0, fund_fees_token_1, protocol_fees_token_0, protocol_fees_token_1, total_fees_token_0,
  total_fees_token_1, total_fees_claimed_token_0, total_fees_claimed_token_1, liquidity, sqrt_price_x64, tick_current, tick_spacing,
  reward_infos, tick_array_bitmap, pool_name, pool_type, extraction_timestamp
FROM flat
