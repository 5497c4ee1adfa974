-- History rows repeating an earlier row, with the id kept.
WITH g AS (
    SELECT id, min(id) OVER (PARTITION BY ShipMMSI, Latitude, Longitude, "timestamp") AS kept_id FROM stored_positions
)
SELECT id, kept_id FROM g WHERE id <> kept_id
