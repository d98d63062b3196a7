SELECT seq_no, arrival_ts, data FROM web_log_records
