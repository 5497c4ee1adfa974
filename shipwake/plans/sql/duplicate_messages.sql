-- Byte-identical values published again under a later seq.
WITH feed AS (SELECT seq, any_value(msg_value) AS msg_value FROM ais_feed GROUP BY seq),
grouped AS (SELECT seq, min(seq) OVER (PARTITION BY msg_value) AS first_seq FROM feed WHERE msg_value IS NOT NULL)
SELECT seq, first_seq, seq - first_seq AS gap FROM grouped WHERE seq <> first_seq
