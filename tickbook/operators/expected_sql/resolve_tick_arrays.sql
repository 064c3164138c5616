-- Bitmap-named starts matched to stored arrays of the same pool, start and run.
SELECT b.pool_address, b.extraction_timestamp, b.start_tick_index, s.tick_array_address
FROM ({expand_tick_bitmap}) b JOIN ({stored_tick_arrays}) s USING (pool_address, extraction_timestamp, start_tick_index)
