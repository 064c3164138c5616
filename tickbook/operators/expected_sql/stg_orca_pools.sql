-- Orca pool rows of every run flattened into 24 typed columns.
SELECT whirlpool.pubkey AS pool_address, whirlpool.token AS pool_token, whirlpool.whirlpool_bump AS whirlpool_bump,
  whirlpool.whirlpools_config AS whirlpools_config, whirlpool.token_mint_a AS token_mint_a, whirlpool.token_mint_b AS token_mint_b,
  whirlpool.token_vault_a AS token_vault_a, whirlpool.token_vault_b AS token_vault_b,
  CASE WHEN regexp_full_match(token_vault_a_amount.amount, '[+-]?[0-9]+') THEN TRY_CAST(token_vault_a_amount.amount AS BIGINT) END AS token_a_amount,
  CASE WHEN regexp_full_match(token_vault_b_amount.amount, '[+-]?[0-9]+') THEN TRY_CAST(token_vault_b_amount.amount AS BIGINT) END AS token_b_amount,
  whirlpool.tick_spacing AS tick_spacing, whirlpool.tick_spacing_seed AS tick_spacing_seed,
  CASE WHEN regexp_full_match(whirlpool.sqrt_price, '[+-]?[0-9]+') THEN TRY_CAST(whirlpool.sqrt_price AS DECIMAL(38,0)) END AS sqrt_price,
  CASE WHEN regexp_full_match(whirlpool.liquidity, '[+-]?[0-9]+') THEN TRY_CAST(whirlpool.liquidity AS DECIMAL(38,0)) END AS liquidity,
  whirlpool.tick_current_index AS tick_current_index, whirlpool.fee_rate AS fee_rate, whirlpool.protocol_fee_rate AS protocol_fee_rate,
  whirlpool.fee_growth_global_a AS fee_growth_global_a, whirlpool.fee_growth_global_b AS fee_growth_global_b,
  CASE WHEN regexp_full_match(whirlpool.protocol_fee_owed_a, '[+-]?[0-9]+') THEN TRY_CAST(whirlpool.protocol_fee_owed_a AS DECIMAL(20,0)) END AS protocol_fee_owed_a,
  CASE WHEN regexp_full_match(whirlpool.protocol_fee_owed_b, '[+-]?[0-9]+') THEN TRY_CAST(whirlpool.protocol_fee_owed_b AS DECIMAL(20,0)) END AS protocol_fee_owed_b,
  whirlpool.reward_infos AS reward_infos, whirlpool.reward_last_updated_timestamp AS reward_last_updated_timestamp,
  CAST(extraction_timestamp AS TIMESTAMP) AS extraction_timestamp
FROM orca_pools_raw
