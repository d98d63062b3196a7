SELECT genre, count(DISTINCT id) AS artists
FROM (SELECT id, unnest(string_split(genres, ', ')) AS genre FROM ({clean_artists}))
GROUP BY genre
