-- One Orca position row per pubkey and run text.
SELECT DISTINCT ON (pubkey, extraction_timestamp) * FROM orca_positions_raw
