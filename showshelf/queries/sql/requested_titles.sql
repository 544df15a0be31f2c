-- The four typical requests to the marts, answered from the raw tables.
SELECT request_id, anime_id,
       row_number() OVER (PARTITION BY request_id ORDER BY total_users DESC NULLS LAST, anime_id)
           AS position,
       title, total_users,
       (SELECT count(*) FROM raw_characters c WHERE c.anime_id = m.anime_id) AS character_rows,
       (SELECT count(*) FROM raw_episodes e WHERE e.anime_id = m.anime_id) AS episode_rows
FROM ${mart_anime} m, (VALUES (1), (2), (3), (4)) requests(request_id)
WHERE [true, airing_year BETWEEN 2000 AND 2014, genre_1 = 'Comedy',
       airing_year >= 2015 AND genre_1 = 'Action'][request_id]
