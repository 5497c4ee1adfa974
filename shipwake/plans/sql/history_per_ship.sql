-- Rows, distinct positions and time range per ship in the history.
SELECT ShipMMSI, count(*) AS n_rows, count(DISTINCT (Latitude, Longitude)) AS n_positions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM stored_positions GROUP BY ShipMMSI
