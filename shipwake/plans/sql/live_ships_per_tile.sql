-- Live ships per tile for 4, 6 and 8 tiles, empty tiles included.
WITH feed AS (
    SELECT seq, any_value(batch_id) AS batch_id, any_value(broker_time) AS broker_time,
           any_value(msg_value) AS msg_value
    FROM ais_feed GROUP BY seq
), texts AS (
    SELECT seq, batch_id, broker_time, msg_value, TRY(decode(msg_value)) AS txt FROM feed
), msgs AS (
    SELECT seq, batch_id, broker_time, msg_value, txt::JSON AS j,
           json_extract_string(txt, '$.MessageType') AS message_type
    FROM texts
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
      AND json_type(txt, '$.MessageType') = 'VARCHAR'
), fields AS (
    SELECT seq, batch_id, broker_time, msg_value, j, message_type,
           CASE WHEN json_type(j, '$.MetaData.MMSI') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(j, '$.MetaData.MMSI') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(json_extract(j, '$.MetaData.MMSI') AS BIGINT) END AS mmsi32,
           CASE WHEN json_type(j, '$.MetaData.MMSI') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(j, '$.MetaData.MMSI') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
                THEN CAST(json_extract(j, '$.MetaData.MMSI') AS BIGINT) END AS mmsi64,
           CASE WHEN json_type(j, '$.MetaData.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.MetaData.latitude') AS DOUBLE) END AS lat,
           CASE WHEN json_type(j, '$.MetaData.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.MetaData.longitude') AS DOUBLE) END AS lon,
           CASE WHEN json_type(j, '$.MetaData.ShipName') = 'VARCHAR'
                THEN json_extract_string(j, '$.MetaData.ShipName') END AS ship_name,
           CASE WHEN json_type(j, '$.MetaData.time_utc') = 'VARCHAR'
                THEN json_extract_string(j, '$.MetaData.time_utc') END AS time_utc
    FROM msgs
)
, live AS (
    SELECT arg_max(lat, seq) AS lat, arg_max(lon, seq) AS lon FROM fields
    WHERE mmsi32 IS NOT NULL AND mmsi32 <> 0 AND lat IS NOT NULL AND lat <> 0 AND lon IS NOT NULL AND lon <> 0
    GROUP BY mmsi32
), valid AS (SELECT * FROM live WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
tiles AS (SELECT n, t FROM (VALUES (4), (6), (8)) v(n), range(0, 8) r(t) WHERE t < n),
placed AS (
    SELECT n, CAST((CASE WHEN lat < 0 THEN 0 ELSE 1 END) * (n / 2) + least(floor((lon + 180) / (360 / (n / 2))), n / 2 - 1) AS INTEGER) AS t
    FROM valid, (VALUES (4), (6), (8)) v(n)
)
SELECT CAST(tiles.n AS INTEGER) AS n_tiles, CAST(tiles.t AS INTEGER) AS tile, count(placed.t) AS n_ships
FROM tiles LEFT JOIN placed ON placed.n = tiles.n AND placed.t = tiles.t
GROUP BY tiles.n, tiles.t
