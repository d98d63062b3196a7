SELECT page_id, a.id AS artist_id FROM (SELECT page_id, unnest(j.artists.items) AS a FROM ({usable_pages}))
