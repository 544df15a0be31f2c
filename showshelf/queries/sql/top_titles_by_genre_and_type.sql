SELECT genre, anime_type,
       (row_number() OVER (PARTITION BY genre, anime_type ORDER BY popularity, anime_id))::INT
           AS position,
       anime_id, title, popularity AS popularity_rank
FROM (SELECT *, unnest(genre_names) AS genre FROM ${staged_titles})
WHERE anime_type != ''
QUALIFY position <= 10
