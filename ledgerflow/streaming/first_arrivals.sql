-- Per log id among records with valid JSON, the record with the smallest seq_no.
SELECT log_id, seq_no, arrival_ts, data FROM (
  SELECT data->>'log_id' AS log_id, seq_no, arrival_ts, data,
         row_number() OVER (PARTITION BY data->>'log_id' ORDER BY seq_no) AS n
  FROM web_log_records WHERE json_valid(data) AND data->>'log_id' IS NOT NULL
) WHERE n = 1
