SELECT x.film_id, CAST(x.genre_id AS INTEGER) AS genre_id, g.genre
FROM (SELECT film_id, unnest(genre_flags) AS flag, unnest(range(0, len(genre_flags))) AS genre_id FROM films) x
JOIN genres g ON g.genre_id = x.genre_id
WHERE x.flag = 1
