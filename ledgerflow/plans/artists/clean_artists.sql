-- Artists of usable pages (status 200, valid JSON), flattened, tokens to null, one copy, complete rows.
WITH pages AS (
  SELECT json_transform(body, '{"artists": {"items": [{"external_urls": {"spotify": "VARCHAR"},
           "followers": {"total": "BIGINT"}, "genres": ["VARCHAR"], "id": "VARCHAR", "name": "VARCHAR",
           "popularity": "BIGINT", "type": "VARCHAR"}]}}') AS j
  FROM artist_pages WHERE http_status = 200 AND json_valid(body)
), items AS (SELECT unnest(j.artists.items) AS a FROM pages),
flat AS (
  SELECT a.external_urls.spotify AS personal_page, a.followers.total AS followers,
         array_to_string(list_transform(a.genres, lambda g: coalesce(g, 'None')), ', ') AS genres,
         a.id AS id, a.name AS name, a.popularity AS popularity, a.type AS type
  FROM items
), tokens AS (
  SELECT * FROM (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
                        ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
                        ('nan'), ('null')) t(tok)
)
SELECT DISTINCT * FROM (
  SELECT CASE WHEN personal_page IN (SELECT tok FROM tokens) THEN NULL ELSE personal_page END AS personal_page,
         followers,
         CASE WHEN genres IN (SELECT tok FROM tokens) THEN NULL ELSE genres END AS genres,
         CASE WHEN id IN (SELECT tok FROM tokens) THEN NULL ELSE id END AS id,
         CASE WHEN name IN (SELECT tok FROM tokens) THEN NULL ELSE name END AS name,
         popularity,
         CASE WHEN type IN (SELECT tok FROM tokens) THEN NULL ELSE type END AS type
  FROM flat
)
WHERE personal_page IS NOT NULL AND followers IS NOT NULL AND genres IS NOT NULL AND id IS NOT NULL
  AND name IS NOT NULL AND popularity IS NOT NULL AND type IS NOT NULL
