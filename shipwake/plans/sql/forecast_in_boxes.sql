-- Watch boxes holding each forecast.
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
, reports AS (
    SELECT seq, mmsi64 AS MMSI, CASE WHEN json_type(j, '$.Message.PositionReport.Latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Latitude') AS DOUBLE) END AS lat1, CASE WHEN json_type(j, '$.Message.PositionReport.Longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Longitude') AS DOUBLE) END AS lon1,
           CASE WHEN json_type(j, '$.Message.PositionReport.Sog') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Sog') AS DOUBLE) END AS sog, CASE WHEN json_type(j, '$.Message.PositionReport.Cog') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Cog') AS DOUBLE) END AS cog, event_time
    FROM timed WHERE message_type = 'PositionReport' AND mmsi64 IS NOT NULL
), usable AS (
    SELECT * FROM reports WHERE lat1 BETWEEN -90 AND 90 AND lon1 BETWEEN -180 AND 180
      AND sog BETWEEN 0 AND 102.2 AND cog >= 0 AND cog < 360
), latest AS (
    SELECT MMSI, max(seq) AS from_seq, arg_max(lat1, seq) AS lat1, arg_max(lon1, seq) AS lon1, arg_max(sog, seq) AS sog,
           arg_max(cog, seq) AS cog, arg_max(event_time, seq) AS event_time
    FROM usable GROUP BY MMSI
), moved AS (
    SELECT *, sog * 1.852 * 60 / 60 / 6371 AS delta, radians(lat1) AS phi1, radians(lon1) AS lam1, radians(cog) AS theta
    FROM latest
), dest AS (
    SELECT *, asin(sin(phi1) * cos(delta) + cos(phi1) * sin(delta) * cos(theta)) AS phi2 FROM moved
), forecast AS (
    SELECT MMSI, from_seq, degrees(phi2) AS Latitude,
           ((degrees(lam1 + atan2(sin(theta) * sin(delta) * cos(phi1), cos(delta) - sin(phi1) * sin(phi2))) + 180) % 360 + 360) % 360 - 180 AS Longitude,
           event_time + INTERVAL 60 MINUTE AS forecast_time
    FROM dest
)

SELECT b.box_id, f.MMSI, f.Latitude, f.Longitude FROM forecast f JOIN watch_boxes b
  ON f.Latitude BETWEEN b.lat_min AND b.lat_max AND f.Longitude BETWEEN b.lon_min AND b.lon_max
