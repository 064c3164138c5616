-- First and last sighting, run count and open state of every Orca position.
WITH r AS (SELECT pubkey, whirlpool, liquidity, CAST(extraction_timestamp AS TIMESTAMP) AS ts FROM orca_positions_raw),
newest AS (SELECT max(ts) AS m FROM r)
SELECT pubkey, min(whirlpool) AS whirlpool, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ts) AS runs_seen,
  max(ts) = any_value(newest.m) AS open_now,
  CASE WHEN regexp_full_match(arg_max(liquidity, ts), '[+-]?[0-9]+') THEN TRY_CAST(arg_max(liquidity, ts) AS DECIMAL(38,0)) END AS last_liquidity
FROM r, newest GROUP BY pubkey
