-- Rows of the history and whether they exceed the cap of 250000.
SELECT count(*) AS n_rows, count(*) > 250000 AS over_cap FROM stored_positions
