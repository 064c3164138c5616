-- Rows of the newest run of orca_positions_raw, unchanged, repeats kept.
SELECT * FROM orca_positions_raw
WHERE CAST(extraction_timestamp AS TIMESTAMP) = (SELECT max(CAST(extraction_timestamp AS TIMESTAMP)) FROM orca_positions_raw)
