WITH lines AS ({clean_lines}),
units AS (SELECT Country, ProductID, CAST(sum(Quantity) AS BIGINT) AS units FROM lines GROUP BY ALL),
ranked AS (SELECT Country, CAST(row_number() OVER (PARTITION BY Country ORDER BY units DESC, ProductID COLLATE C ASC) AS INTEGER) AS rank,
                  ProductID, units FROM units)
SELECT * FROM ranked WHERE rank <= 10
