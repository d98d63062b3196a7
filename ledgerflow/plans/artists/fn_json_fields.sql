SELECT a.external_urls.spotify AS personal_page, a.followers.total AS followers,
       array_to_string(list_transform(a.genres, lambda g: coalesce(g, 'None')), ', ') AS genres,
       a.id AS id, a.name AS name, a.popularity AS popularity, a.type AS type
FROM (SELECT unnest(j.artists.items) AS a FROM ({usable_pages}))
