SELECT 'raw_episodes' AS table_name, anime_id, episode_id AS child_id, count(*) AS row_count,
       count(DISTINCT (title, score, filler)) AS versions
FROM raw_episodes WHERE episode_id IS NOT NULL
GROUP BY anime_id, episode_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_characters', anime_id, character_id, count(*), count(DISTINCT (name, image_url))
FROM raw_characters WHERE character_id IS NOT NULL
GROUP BY anime_id, character_id HAVING count(*) > 1
