SELECT page_id, a.id AS artist_id,
       array_to_string(list_transform(a.genres, lambda g: coalesce(g, 'None')), ', ') AS genres
FROM (SELECT page_id, unnest(j.artists.items) AS a FROM ({usable_pages}))
