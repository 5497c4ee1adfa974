-- Fixes, time span, distance and fastest leg per ship.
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
), timed AS (
    SELECT *, (CASE WHEN regexp_full_match(time_utc, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})? \+0000 UTC')
                THEN TRY(CAST(strptime(substr(time_utc, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
                         + to_microseconds(CAST(rpad(substr(coalesce(nullif(regexp_extract(time_utc, '\.(\d{1,9}) ', 1), ''), '0'), 1, 6), 6, '0') AS BIGINT))) END) AT TIME ZONE 'UTC' AS event_time FROM fields
)
, fixes AS (
    SELECT seq, mmsi32 AS ShipMMSI, lat, lon, event_time FROM timed
    WHERE mmsi32 IS NOT NULL AND event_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), linked AS (
    SELECT ShipMMSI, lag(seq) OVER w AS from_seq, seq AS to_seq, lag(event_time) OVER w AS from_time,
           event_time AS to_time, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1, lat AS lat2, lon AS lon2
    FROM fixes WINDOW w AS (PARTITION BY ShipMMSI ORDER BY event_time, seq)
), legs AS (
    SELECT ShipMMSI, from_seq, to_seq, from_time, to_time,
           (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS seconds,
           2 * 6371 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
                                + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) AS distance_km
    FROM linked WHERE from_seq IS NOT NULL
)
, per_fix AS (
    SELECT ShipMMSI, count(*) AS n_fixes, min(event_time) AS first_time, max(event_time) AS last_time FROM fixes GROUP BY ShipMMSI
), per_leg AS (
    SELECT ShipMMSI, sum(distance_km) AS total_km,
           max(CASE WHEN seconds > 0 THEN distance_km / 1.852 / (seconds / 3600) END) AS max_knots
    FROM legs GROUP BY ShipMMSI
)
SELECT f.ShipMMSI, f.n_fixes, f.first_time, f.last_time, coalesce(l.total_km, 0.0) AS total_km, l.max_knots
FROM per_fix f LEFT JOIN per_leg l USING (ShipMMSI)
