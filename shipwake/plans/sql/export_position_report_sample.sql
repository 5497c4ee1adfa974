-- The first 10 PositionReports as the 13-column report.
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

SELECT seq, broker_time AS "timestamp", mmsi64 AS MMSI, ship_name AS ShipName,
       CASE WHEN json_type(j, '$.Message.PositionReport.UserID') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.PositionReport.UserID') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract(j, '$.Message.PositionReport.UserID') AS BIGINT) END AS UserID, CASE WHEN json_type(j, '$.Message.PositionReport.Latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Latitude') AS DOUBLE) END AS Latitude, CASE WHEN json_type(j, '$.Message.PositionReport.Longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Longitude') AS DOUBLE) END AS Longitude,
       CASE WHEN json_type(j, '$.Message.PositionReport.Sog') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Sog') AS DOUBLE) END AS SOG, CASE WHEN json_type(j, '$.Message.PositionReport.Cog') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.PositionReport.Cog') AS DOUBLE) END AS Cog, CASE WHEN json_type(j, '$.Message.PositionReport.NavigationalStatus') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.PositionReport.NavigationalStatus') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.Message.PositionReport.NavigationalStatus') AS INTEGER) END AS NavigationalStatus,
       CASE WHEN json_type(j, '$.Message.PositionReport.PositionAccuracy') = 'BOOLEAN' THEN CAST(json_extract(j, '$.Message.PositionReport.PositionAccuracy') AS BOOLEAN) END AS PositionAccuracy, time_utc, CASE WHEN json_type(j, '$.Message.PositionReport.RateOfTurn') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.PositionReport.RateOfTurn') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.Message.PositionReport.RateOfTurn') AS INTEGER) END AS RateOfTurn,
       CASE WHEN json_type(j, '$.Message.PositionReport.TrueHeading') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.PositionReport.TrueHeading') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.Message.PositionReport.TrueHeading') AS INTEGER) END AS TrueHeading
FROM fields WHERE message_type = 'PositionReport'
ORDER BY seq LIMIT 10
