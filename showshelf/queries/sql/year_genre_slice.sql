SELECT anime_id, title, airing_start, airing_year, total_users,
       row_number() OVER (ORDER BY total_users DESC, anime_id) AS position
FROM ${mart_anime}
WHERE airing_year BETWEEN 2010 AND 2019 AND genre_1 = 'Action'
