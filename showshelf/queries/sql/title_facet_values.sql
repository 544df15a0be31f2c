WITH titles AS ${staged_titles}
SELECT anime_id, 'genre' AS facet, unnest(genre_list) AS value FROM titles
UNION SELECT anime_id, 'theme', unnest(theme_list) FROM titles
UNION SELECT anime_id, 'studio', unnest(studio_list) FROM titles
UNION SELECT anime_id, 'type', anime_type FROM titles WHERE anime_type IS NOT NULL
