-- Fixes and distinct ships per cell and ship category.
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
, types AS (
    SELECT mmsi64 AS MMSI, arg_max(code, seq) AS type_code FROM (
        SELECT seq, mmsi64, CASE message_type WHEN 'ShipStaticData' THEN CASE WHEN json_type(j, '$.Message.ShipStaticData.Type') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.ShipStaticData.Type') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.Message.ShipStaticData.Type') AS INTEGER) END
                                              ELSE CASE WHEN json_type(j, '$.Message.ExtendedClassBPositionReport.Type') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.ExtendedClassBPositionReport.Type') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.Message.ExtendedClassBPositionReport.Type') AS INTEGER) END END AS code
        FROM fields WHERE message_type IN ('ShipStaticData', 'ExtendedClassBPositionReport')
    ) WHERE mmsi64 IS NOT NULL AND code IS NOT NULL GROUP BY mmsi64
), categorised AS (
    SELECT f.*, t.type_code,
           CASE WHEN t.type_code IS NULL THEN 'unknown' WHEN t.type_code = 30 THEN 'fishing'
                WHEN t.type_code IN (31, 32, 52) THEN 'tug' WHEN t.type_code IN (36, 37) THEN 'yacht'
                WHEN t.type_code BETWEEN 60 AND 69 THEN 'passenger' WHEN t.type_code BETWEEN 70 AND 79 THEN 'cargo'
                WHEN t.type_code BETWEEN 80 AND 89 THEN 'tanker' ELSE 'other' END AS category
    FROM fields f LEFT JOIN types t ON f.mmsi32 = t.MMSI
)

SELECT category, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS n_fixes, count(DISTINCT mmsi32) AS n_ships
FROM categorised WHERE mmsi32 IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2, 3
