-- Ship and position records with null required fields.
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
, statics AS (
    SELECT seq, batch_id, CASE WHEN json_type(j, '$.Message.ShipStaticData.ImoNumber') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.Message.ShipStaticData.ImoNumber') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract(j, '$.Message.ShipStaticData.ImoNumber') AS BIGINT) END AS ImoNumber, mmsi64 AS MMSI,
           trim(ship_name, ' ') AS ShipName, CASE WHEN json_type(j, '$.Message.ShipStaticData.MaximumStaticDraught') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.ShipStaticData.MaximumStaticDraught') AS DOUBLE) END AS MaximumStaticDraught,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.Dimension.A') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.ShipStaticData.Dimension.A') AS DOUBLE) END + CASE WHEN json_type(j, '$.Message.ShipStaticData.Dimension.B') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.ShipStaticData.Dimension.B') AS DOUBLE) END AS Length,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.Dimension.C') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.ShipStaticData.Dimension.C') AS DOUBLE) END + CASE WHEN json_type(j, '$.Message.ShipStaticData.Dimension.D') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Message.ShipStaticData.Dimension.D') AS DOUBLE) END AS Width
    FROM fields WHERE message_type = 'ShipStaticData'
), ship_rows AS (
    SELECT batch_id, min(seq) AS first_seq, ImoNumber, MMSI, ShipName, MaximumStaticDraught,
           CAST(trunc(Length) AS BIGINT) AS Length, CAST(trunc(Width) AS BIGINT) AS Width
    FROM statics WHERE ImoNumber > 0
    GROUP BY batch_id, ImoNumber, MMSI, ShipName, MaximumStaticDraught, statics.Length, statics.Width
)

SELECT 'ship' AS kind, first_seq AS seq, concat_ws(',', CASE WHEN ImoNumber IS NULL THEN 'ImoNumber' END, CASE WHEN MMSI IS NULL THEN 'MMSI' END, CASE WHEN ShipName IS NULL THEN 'ShipName' END, CASE WHEN MaximumStaticDraught IS NULL THEN 'MaximumStaticDraught' END, CASE WHEN Length IS NULL THEN 'Length' END, CASE WHEN Width IS NULL THEN 'Width' END) AS null_fields FROM ship_rows WHERE concat_ws(',', CASE WHEN ImoNumber IS NULL THEN 'ImoNumber' END, CASE WHEN MMSI IS NULL THEN 'MMSI' END, CASE WHEN ShipName IS NULL THEN 'ShipName' END, CASE WHEN MaximumStaticDraught IS NULL THEN 'MaximumStaticDraught' END, CASE WHEN Length IS NULL THEN 'Length' END, CASE WHEN Width IS NULL THEN 'Width' END) <> ''
UNION ALL
SELECT 'position', seq, concat_ws(',', CASE WHEN mmsi32 IS NULL THEN 'ShipMMSI' END, CASE WHEN lat IS NULL THEN 'Latitude' END, CASE WHEN lon IS NULL THEN 'Longitude' END) FROM fields WHERE concat_ws(',', CASE WHEN mmsi32 IS NULL THEN 'ShipMMSI' END, CASE WHEN lat IS NULL THEN 'Latitude' END, CASE WHEN lon IS NULL THEN 'Longitude' END) <> ''
