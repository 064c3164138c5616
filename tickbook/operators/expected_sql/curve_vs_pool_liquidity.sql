-- Latest-run Orca pools: stored liquidity against the curve at the current tick.
WITH curve AS ({orca_liquidity_distribution}),
runs AS ({orca_pool_runs}),
p AS (SELECT * FROM runs WHERE ts = (SELECT max(ts) FROM runs)),
c AS (
  SELECT p.pool_address, arg_max(c.active_liquidity, c.tick_index) AS curve_liquidity
  FROM p JOIN curve c ON c.pool = p.pool_address AND c.tick_index <= p.tick_current_index GROUP BY p.pool_address
)
SELECT p.pool_address, p.tick_current_index, p.liquidity AS stored_liquidity, c.curve_liquidity,
  coalesce(p.liquidity = c.curve_liquidity, false) AS matches
FROM p LEFT JOIN c USING (pool_address)
