-- The eleven not-null rules of the raw tables, with whether each passed.
SELECT *, failures = 0 AS passed FROM (
SELECT 'raydium_pools_raw' AS table_name, 'timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE "timestamp" IS NULL) AS failures FROM raydium_pools_raw
UNION ALL SELECT 'raydium_pools_raw', 'extraction_timestamp', 'not_null', count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM raydium_pools_raw
UNION ALL SELECT 'raydium_pools_positions_raw', 'poolId', 'not_null', count(*) FILTER (WHERE poolId IS NULL) FROM raydium_pools_positions_raw
UNION ALL SELECT 'raydium_pools_positions_raw', 'extraction_timestamp', 'not_null', count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM raydium_pools_positions_raw
UNION ALL SELECT 'raydium_personal_position_raw', 'nftMint', 'not_null', count(*) FILTER (WHERE nftMint IS NULL) FROM raydium_personal_position_raw
UNION ALL SELECT 'raydium_personal_position_raw', 'poolId', 'not_null', count(*) FILTER (WHERE poolId IS NULL) FROM raydium_personal_position_raw
UNION ALL SELECT 'raydium_personal_position_raw', 'extraction_timestamp', 'not_null', count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM raydium_personal_position_raw
UNION ALL SELECT 'raydium_ticks_raw', 'pool', 'not_null', count(*) FILTER (WHERE pool IS NULL) FROM raydium_ticks_raw
UNION ALL SELECT 'raydium_ticks_raw', 'extraction_timestamp', 'not_null', count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM raydium_ticks_raw
UNION ALL SELECT 'orca_pools_raw', 'whirlpool', 'not_null', count(*) FILTER (WHERE whirlpool IS NULL) FROM orca_pools_raw
UNION ALL SELECT 'orca_pools_raw', 'extraction_timestamp', 'not_null', count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM orca_pools_raw
)
