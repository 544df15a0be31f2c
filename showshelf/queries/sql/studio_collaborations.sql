WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY studio) AS titles
    FROM (SELECT anime_id, score, unnest(studio_names) AS studio FROM ${staged_titles})
)
SELECT a.studio AS studio_a, b.studio AS studio_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS overlap, avg(a.score) AS mean_score
FROM credits a JOIN credits b ON a.anime_id = b.anime_id AND a.studio < b.studio
GROUP BY a.studio, b.studio, a.titles, b.titles
