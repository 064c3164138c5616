-- Not-null and unique rule violations of the staging and gold models, one row per rule.
WITH m_stg_orca_pools AS ({stg_orca_pools}),
m_stg_raydium_pools AS ({stg_raydium_pools}),
m_orca_liquidity_distribution AS ({orca_liquidity_distribution}),
m_raydium_liquidity_distribution AS ({raydium_liquidity_distribution}),
m_orca_token_amounts AS ({orca_token_amounts}),
m_raydium_token_amounts AS ({raydium_token_amounts}),
m_orca_pools_metadata AS ({orca_pools_metadata}),
m_raydium_pools_metadata AS ({raydium_pools_metadata})
SELECT 'stg_orca_pools' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'whirlpools_config' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "whirlpools_config" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'token_mint_a' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_a" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'token_mint_b' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_b" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'token_vault_a' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_a" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'token_vault_b' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_b" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_orca_pools' AS model, 'extraction_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS failures FROM m_stg_orca_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'program' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "program" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'space' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "space" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'amm_config' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "amm_config" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'owner' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "owner" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'token_mint_0' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_0" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'token_mint_1' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_1" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'token_vault_0' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_0" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'token_vault_1' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_1" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'mint_decimals_0' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "mint_decimals_0" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'mint_decimals_1' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "mint_decimals_1" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'pool_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_name" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'pool_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_type" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'stg_raydium_pools' AS model, 'extraction_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS failures FROM m_stg_raydium_pools
UNION ALL
SELECT 'orca_liquidity_distribution' AS model, 'pool' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool" IS NULL) AS failures FROM m_orca_liquidity_distribution
UNION ALL
SELECT 'orca_liquidity_distribution' AS model, 'tick_index' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_index" IS NULL) AS failures FROM m_orca_liquidity_distribution
UNION ALL
SELECT 'orca_liquidity_distribution' AS model, 'active_liquidity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "active_liquidity" IS NULL) AS failures FROM m_orca_liquidity_distribution
UNION ALL
SELECT 'raydium_liquidity_distribution' AS model, 'poolId' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "poolId" IS NULL) AS failures FROM m_raydium_liquidity_distribution
UNION ALL
SELECT 'raydium_liquidity_distribution' AS model, 'tick_index' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_index" IS NULL) AS failures FROM m_raydium_liquidity_distribution
UNION ALL
SELECT 'raydium_liquidity_distribution' AS model, 'active_liquidity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "active_liquidity" IS NULL) AS failures FROM m_raydium_liquidity_distribution
UNION ALL
SELECT 'orca_token_amounts' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_orca_token_amounts
UNION ALL
SELECT 'orca_token_amounts' AS model, 'token_mint_a' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_a" IS NULL) AS failures FROM m_orca_token_amounts
UNION ALL
SELECT 'orca_token_amounts' AS model, 'token_mint_b' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_b" IS NULL) AS failures FROM m_orca_token_amounts
UNION ALL
SELECT 'orca_token_amounts' AS model, 'token_a_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_a_amount" IS NULL) AS failures FROM m_orca_token_amounts
UNION ALL
SELECT 'orca_token_amounts' AS model, 'token_b_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_b_amount" IS NULL) AS failures FROM m_orca_token_amounts
UNION ALL
SELECT 'orca_token_amounts', 'pool_address', 'unique', (SELECT count(*) FROM (SELECT "pool_address" FROM m_orca_token_amounts WHERE "pool_address" IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'raydium_token_amounts' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_raydium_token_amounts
UNION ALL
SELECT 'raydium_token_amounts' AS model, 'token_a_mint' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_a_mint" IS NULL) AS failures FROM m_raydium_token_amounts
UNION ALL
SELECT 'raydium_token_amounts' AS model, 'token_b_mint' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_b_mint" IS NULL) AS failures FROM m_raydium_token_amounts
UNION ALL
SELECT 'raydium_token_amounts' AS model, 'token_a_balance' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_a_balance" IS NULL) AS failures FROM m_raydium_token_amounts
UNION ALL
SELECT 'raydium_token_amounts' AS model, 'token_b_balance' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_b_balance" IS NULL) AS failures FROM m_raydium_token_amounts
UNION ALL
SELECT 'raydium_token_amounts', 'pool_address', 'unique', (SELECT count(*) FROM (SELECT "pool_address" FROM m_raydium_token_amounts WHERE "pool_address" IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'token_mint_a' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_a" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'token_mint_b' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_b" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'token_a_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_a_amount" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'token_b_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_b_amount" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'tick_spacing' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_spacing" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'sqrt_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "sqrt_price" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'liquidity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "liquidity" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'tick_current_index' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_current_index" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'fee_rate' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "fee_rate" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'protocol_fee_rate' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "protocol_fee_rate" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata' AS model, 'extraction_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS failures FROM m_orca_pools_metadata
UNION ALL
SELECT 'orca_pools_metadata', 'pool_address', 'unique', (SELECT count(*) FROM (SELECT "pool_address" FROM m_orca_pools_metadata WHERE "pool_address" IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'pool_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "pool_address" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_mint_0' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_0" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_mint_1' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_mint_1" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'mint_decimals_0' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "mint_decimals_0" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'mint_decimals_1' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "mint_decimals_1" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_vault_0_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_0_amount" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_vault_1_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_1_amount" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_vault_0_balance' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_0_balance" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'token_vault_1_balance' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "token_vault_1_balance" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'liquidity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "liquidity" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'sqrt_price_x64' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "sqrt_price_x64" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'tick_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_current" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'tick_spacing' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "tick_spacing" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata' AS model, 'extraction_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS failures FROM m_raydium_pools_metadata
UNION ALL
SELECT 'raydium_pools_metadata', 'pool_address', 'unique', (SELECT count(*) FROM (SELECT "pool_address" FROM m_raydium_pools_metadata WHERE "pool_address" IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
