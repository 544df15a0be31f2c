SELECT studio, count(*) AS productions, (rank() OVER (ORDER BY count(*) DESC))::INT AS studio_rank
FROM (
    SELECT unnest(studio_names) AS studio
    FROM (FROM ${staged_titles} ORDER BY popularity, anime_id LIMIT 50)
)
GROUP BY studio
