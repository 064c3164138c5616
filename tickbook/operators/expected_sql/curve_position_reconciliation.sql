-- Latest Orca curve against the liquidity of the distinct positions covering each tick (direct range join).
WITH curve AS ({orca_liquidity_distribution}),
latest AS (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) AS m FROM orca_ticks_raw WHERE len(tick_arrays) > 0),
pos AS (
  SELECT DISTINCT ON (pubkey) pubkey, whirlpool, tick_lower_index, tick_upper_index,
    CASE WHEN regexp_full_match(liquidity, '[+-]?[0-9]+') THEN CAST(liquidity AS HUGEINT) END AS liq
  FROM orca_positions_raw, latest WHERE CAST(extraction_timestamp AS TIMESTAMP) = latest.m
),
cov AS (
  SELECT c.pool, c.tick_index, any_value(c.active_liquidity) AS curve_liquidity, coalesce(sum(p.liq), 0) AS position_liquidity
  FROM curve c LEFT JOIN pos p ON p.whirlpool = c.pool AND p.tick_lower_index <= c.tick_index AND c.tick_index < p.tick_upper_index
  WHERE c.tick_index IS NOT NULL GROUP BY c.pool, c.tick_index
)
SELECT pool, tick_index, curve_liquidity, CAST(position_liquidity AS DECIMAL(38,0)) AS position_liquidity,
  CAST(curve_liquidity - position_liquidity AS DECIMAL(38,0)) AS difference
FROM cov
