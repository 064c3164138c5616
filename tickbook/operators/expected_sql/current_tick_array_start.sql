-- Array start of each Raydium pool's current tick (floored once) against the stored value.
SELECT pool_address, ts AS extraction_timestamp, current_tick, tick_spacing,
  CAST(current_tick - ((current_tick % (60 * tick_spacing)) + 60 * tick_spacing) % (60 * tick_spacing) AS INTEGER) AS array_start,
  stored_start,
  stored_start = CAST(current_tick - ((current_tick % (60 * tick_spacing)) + 60 * tick_spacing) % (60 * tick_spacing) AS INTEGER) AS matches
FROM (
  SELECT pool.address AS pool_address, CAST(extraction_timestamp AS TIMESTAMP) AS ts, currentTick AS current_tick,
    tickSpacing AS tick_spacing, currentArrayStart AS stored_start, TRY_CAST("timestamp" AS TIMESTAMP) AS fetched,
    tokenVault0.amount AS v0, pool.parsed.data.tokenMint0 AS t_mint_a, pool.parsed.data.tokenMint1 AS t_mint_b,
      tokenVault0.balance AS t_bal_a, tokenVault1.balance AS t_bal_b, currentTick AS t_tick, tickSpacing AS t_spacing,
      currentArrayStart AS t_start
  FROM raydium_pools_raw
) QUALIFY row_number() OVER (PARTITION BY pool_address, ts ORDER BY fetched DESC NULLS LAST, TRY_CAST(v0 AS DOUBLE) NULLS FIRST, v0 NULLS FIRST, fetched NULLS FIRST, t_mint_a NULLS FIRST, t_mint_b NULLS FIRST, t_bal_a NULLS FIRST,
    t_bal_b NULLS FIRST, v0 NULLS FIRST, t_tick NULLS FIRST, t_spacing NULLS FIRST, t_start NULLS FIRST) = 1
