-- Raydium account reads, once per address and read time, with their type from tag and length.
WITH t(name, size) AS (VALUES ('PoolState', 1544), ('PersonalPositionState', 281), ('ProtocolPositionState', 225),
                              ('TickArrayState', 10240), ('TickArrayBitmapExtension', 1832)),
tags AS (SELECT name, size, upper(substr(sha256('account:' || name), 1, 16)) AS tag FROM t),
a AS (
  SELECT DISTINCT ON (address, extraction_timestamp) address, extraction_timestamp, octet_length(data) AS space,
    upper(substr(hex(data), 1, 16)) AS head
  FROM accounts WHERE program_id = 'CLmm5RdYx8JtQwP2gKz9VnB3aHcE7uLfS4oMiD6eTrW'
)
SELECT a.address, a.extraction_timestamp, 'raydium_amm_v3' AS program, CAST(a.space AS INTEGER) AS space,
  tags.name AS account_type, tags.name IS NOT NULL AS ok
FROM a LEFT JOIN tags ON a.head = tags.tag AND a.space = tags.size
