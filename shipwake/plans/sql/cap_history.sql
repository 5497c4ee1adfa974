-- The history after deleting whole chunks of 10000 oldest rows down to the cap of 250000.
WITH n AS (SELECT count(*) AS n FROM stored_positions),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, id ASC) AS age FROM stored_positions)
SELECT id, ShipMMSI, Latitude, Longitude, "timestamp" FROM ranked, n
WHERE age > 10000 * greatest(0, CAST(ceil((n.n - 250000) / 10000.0) AS BIGINT))
