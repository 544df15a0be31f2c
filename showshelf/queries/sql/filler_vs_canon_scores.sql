WITH kinds AS (
    SELECT anime_id, filler, count(*) AS episodes, avg(score) AS mean
    FROM raw_episodes WHERE score > 0 GROUP BY ALL
)
SELECT anime_id, c.episodes AS canon_episodes, f.episodes AS filler_episodes,
       c.mean AS canon_mean, f.mean AS filler_mean, f.mean / c.mean AS score_ratio
FROM kinds c JOIN kinds f USING (anime_id)
WHERE f.filler AND NOT c.filler
