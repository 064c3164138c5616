-- Raydium pool rows of every run flattened into 48 typed snake_case columns.
SELECT pool.address AS pool_address, pool.program AS program, CAST(pool.space AS VARCHAR) AS space,
  pool.parsed.data.bump AS bump, pool.parsed.data.ammConfig AS amm_config, pool.parsed.data.owner AS owner,
  pool.parsed.data.observationKey AS observation_key, pool.parsed.data.openTime AS open_time,
  CAST(pool.parsed.data.status AS BIGINT) AS status,
  pool.parsed.data.tokenMint0 AS token_mint_0, pool.parsed.data.tokenMint1 AS token_mint_1,
  pool.parsed.data.tokenVault0 AS token_vault_0, pool.parsed.data.tokenVault1 AS token_vault_1,
  pool.parsed.data.mintDecimals0 AS mint_decimals_0, pool.parsed.data.mintDecimals1 AS mint_decimals_1,
  TRY_CAST(tokenVault0.amount AS DOUBLE) AS token_vault_0_amount, TRY_CAST(tokenVault1.amount AS DOUBLE) AS token_vault_1_amount,
  CASE WHEN regexp_full_match(tokenVault0.balance, '[+-]?[0-9]+') THEN TRY_CAST(tokenVault0.balance AS BIGINT) END AS token_vault_0_balance,
  CASE WHEN regexp_full_match(tokenVault1.balance, '[+-]?[0-9]+') THEN TRY_CAST(tokenVault1.balance AS BIGINT) END AS token_vault_1_balance,
  CASE WHEN regexp_full_match(pool.parsed.data.swapInAmountToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.swapInAmountToken0 AS DECIMAL(38,0)) END AS swap_in_amount_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.swapInAmountToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.swapInAmountToken1 AS DECIMAL(38,0)) END AS swap_in_amount_token_1,
  CASE WHEN regexp_full_match(pool.parsed.data.swapOutAmountToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.swapOutAmountToken0 AS DECIMAL(38,0)) END AS swap_out_amount_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.swapOutAmountToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.swapOutAmountToken1 AS DECIMAL(38,0)) END AS swap_out_amount_token_1,
  pool.parsed.data.feeGrowthGlobal0X64 AS fee_growth_global_0_x64, pool.parsed.data.feeGrowthGlobal1X64 AS fee_growth_global_1_x64,
  CASE WHEN regexp_full_match(pool.parsed.data.fundFeesToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.fundFeesToken0 AS DECIMAL(20,0)) END AS fund_fees_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.fundFeesToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.fundFeesToken1 AS DECIMAL(20,0)) END AS fund_fees_token_1,
  CASE WHEN regexp_full_match(pool.parsed.data.protocolFeesToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.protocolFeesToken0 AS DECIMAL(20,0)) END AS protocol_fees_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.protocolFeesToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.protocolFeesToken1 AS DECIMAL(20,0)) END AS protocol_fees_token_1,
  CASE WHEN regexp_full_match(pool.parsed.data.totalFeesToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.totalFeesToken0 AS DECIMAL(20,0)) END AS total_fees_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.totalFeesToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.totalFeesToken1 AS DECIMAL(20,0)) END AS total_fees_token_1,
  CASE WHEN regexp_full_match(pool.parsed.data.totalFeesClaimedToken0, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.totalFeesClaimedToken0 AS DECIMAL(20,0)) END AS total_fees_claimed_token_0,
  CASE WHEN regexp_full_match(pool.parsed.data.totalFeesClaimedToken1, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.totalFeesClaimedToken1 AS DECIMAL(20,0)) END AS total_fees_claimed_token_1,
  CASE WHEN regexp_full_match(pool.parsed.data.liquidity, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.liquidity AS DECIMAL(38,0)) END AS liquidity,
  CASE WHEN regexp_full_match(pool.parsed.data.sqrtPriceX64, '[+-]?[0-9]+') THEN TRY_CAST(pool.parsed.data.sqrtPriceX64 AS DECIMAL(38,0)) END AS sqrt_price_x64,
  pool.parsed.data.tickCurrent AS tick_current, pool.parsed.data.tickSpacing AS tick_spacing,
  pool.parsed.data.padding AS padding, pool.parsed.data.padding1 AS padding_1, pool.parsed.data.padding2 AS padding_2,
  pool.parsed.data.padding3 AS padding_3, pool.parsed.data.padding4 AS padding_4, pool.parsed.data.recentEpoch AS recent_epoch,
  list_transform(pool.parsed.data.rewardInfos, lambda r: MAP {
    'rewardState': CAST(r.rewardState AS VARCHAR), 'openTime': r.openTime, 'endTime': r.endTime, 'lastUpdateTime': r.lastUpdateTime,
    'emissionsPerSecondX64': r.emissionsPerSecondX64, 'rewardTotalEmissioned': r.rewardTotalEmissioned, 'rewardClaimed': r.rewardClaimed,
    'tokenMint': r.tokenMint, 'tokenVault': r.tokenVault, 'authority': r.authority, 'rewardGrowthGlobalX64': r.rewardGrowthGlobalX64}) AS reward_infos,
  pool.parsed.data.tickArrayBitmap AS tick_array_bitmap, pool.parsed.name AS pool_name, pool.parsed.type AS pool_type,
  CAST(extraction_timestamp AS TIMESTAMP) AS extraction_timestamp
FROM raydium_pools_raw
