WITH titles AS (
    SELECT anime_id, score, total, genre_names,
           list_distinct([d FOR d IN string_split(demographics, ', ') IF d != '']) AS audiences
    FROM ${staged_titles} LEFT JOIN raw_statistics USING (anime_id)
), g AS (
    SELECT anime_id, unnest(if(len(genre_names) > 0, genre_names, ['(none)'])) AS genre FROM titles
), d AS (
    SELECT anime_id, unnest(if(len(audiences) > 0, audiences, ['(none)'])) AS demographic
    FROM titles
), members AS (
    SELECT 'both' AS level, anime_id, genre, demographic FROM g JOIN d USING (anime_id)
    UNION ALL SELECT 'genre', anime_id, genre, NULL FROM g
    UNION ALL SELECT 'demographic', anime_id, NULL, demographic FROM d
    UNION ALL SELECT 'all', anime_id, NULL, NULL FROM titles
)
SELECT level, genre, demographic, count(*) AS titles, avg(score) AS mean_score,
       coalesce(sum(total), 0)::BIGINT AS total_users
FROM members JOIN titles USING (anime_id)
GROUP BY ALL
