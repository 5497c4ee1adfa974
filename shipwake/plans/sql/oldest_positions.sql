-- The 10000 oldest history rows by insert time, then id.
SELECT id, ShipMMSI, Latitude, Longitude, "timestamp" FROM stored_positions
ORDER BY "timestamp" ASC NULLS LAST, id ASC LIMIT 10000
