SELECT 'mart_anime' AS table_name, count(*) AS row_count, count(DISTINCT anime_id) AS title_count,
       count(*) FILTER (title IS NULL) AS unnamed_rows
FROM raw_descriptions
UNION ALL
SELECT 'mart_episodes', count(*), count(DISTINCT anime_id), count(*) FILTER (anime_title IS NULL)
FROM ${mart_episodes}
UNION ALL
SELECT 'mart_characters', count(*), count(DISTINCT anime_id), count(*) FILTER (anime_title IS NULL)
FROM ${mart_characters}
