-- The ten latest-run Orca pools with the most liquidity, ties by address.
WITH runs AS ({orca_pool_runs}),
p AS (SELECT * FROM runs WHERE ts = (SELECT max(ts) FROM runs) AND liquidity IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY liquidity DESC, pool_address) AS INTEGER) AS rank, pool_address,
  mint_a AS token_mint_a, mint_b AS token_mint_b, liquidity
FROM p ORDER BY liquidity DESC, pool_address LIMIT 10
