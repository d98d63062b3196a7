-- Records with valid JSON, flattened by field name; event_time only from ISO text ending in 'Z'.
SELECT seq_no, data->>'log_id' AS log_id,
       CASE WHEN regexp_full_match(data->>'event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
            THEN CAST(replace(data->>'event_time', 'Z', '') AS TIMESTAMP) END AS event_time,
       data->>'client_ip' AS client_ip, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id,
       data->>'method' AS method, data->>'path' AS path, TRY_CAST(data->>'status' AS INTEGER) AS status,
       TRY_CAST(data->>'bytes' AS BIGINT) AS bytes, data->>'user_agent' AS user_agent,
       data->'geo'->>'country' AS country, data->'geo'->>'city' AS city
FROM web_log_records WHERE json_valid(data)
