-- Micro-batches in which some record was read more than once.
WITH reads AS (SELECT batch_id, seq, count(*) AS n FROM ais_feed GROUP BY batch_id, seq)
SELECT batch_id, sum(n) AS n_rows, count(*) AS n_records, count(*) FILTER (WHERE n > 1) AS n_replayed_records,
       max(n) AS max_reads
FROM reads GROUP BY batch_id HAVING count(*) FILTER (WHERE n > 1) > 0
