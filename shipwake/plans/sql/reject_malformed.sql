-- Feed records the bridge skips, with the first failing check.
WITH feed AS (SELECT seq, any_value(msg_value) AS msg_value FROM ais_feed GROUP BY seq),
texts AS (SELECT seq, msg_value, TRY(decode(msg_value)) AS txt FROM feed),
checked AS (
    SELECT seq,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'not_json'
                WHEN json_type(txt, '$.MessageType') IS DISTINCT FROM 'VARCHAR' THEN 'no_message_type' END AS reject_reason
    FROM texts
)
SELECT seq, reject_reason FROM checked WHERE reject_reason IS NOT NULL
