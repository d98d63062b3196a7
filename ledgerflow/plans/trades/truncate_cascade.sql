SELECT * FROM (VALUES ('stockinfo', CAST(0 AS BIGINT)), ('stocktrade', CAST(0 AS BIGINT))) t(table_name, n_rows)
