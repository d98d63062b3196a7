-- Pages answered 200 with valid JSON, their items typed by field name.
SELECT page_id, json_transform(body, '{"artists": {"items": [{"external_urls": {"spotify": "VARCHAR"},
         "followers": {"total": "BIGINT"}, "genres": ["VARCHAR"], "id": "VARCHAR", "name": "VARCHAR",
         "popularity": "BIGINT", "type": "VARCHAR"}]}}') AS j
FROM artist_pages WHERE http_status = 200 AND json_valid(body)
