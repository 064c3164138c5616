-- One row per Orca tick slot of every array of every run, with its 1-based slot position.
WITH arrays AS (SELECT pool, CAST(extraction_timestamp AS TIMESTAMP) AS ts, unnest(tick_arrays) AS a FROM orca_ticks_raw),
slots AS (SELECT pool, ts, a.start_tick_index AS startindex, unnest(range(len(a.ticks))) AS i, a.ticks AS ticks FROM arrays)
SELECT pool, startindex, CAST(i + 1 AS INTEGER) AS slot_index_1_based, ticks[i + 1].initialized AS initialized,
  ticks[i + 1].liquidity_net AS liquidity_net, ticks[i + 1].liquidity_gross AS liquidity_gross, ts AS extraction_timestamp
FROM slots
