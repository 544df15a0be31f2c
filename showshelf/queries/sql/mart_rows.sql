-- Every row of the three marts as JSON.
SELECT 'mart_anime' AS table_name, anime_id, to_json(m) AS fields FROM ${mart_anime} m
UNION ALL SELECT 'mart_episodes', anime_id, to_json(m) FROM ${mart_episodes} m
UNION ALL SELECT 'mart_characters', anime_id, to_json(m) FROM ${mart_characters} m
