SELECT studio, count(*) AS titles, avg(score) AS mean_score,
       coalesce(sum(total), 0)::BIGINT AS total_users,
       CASE WHEN sum(c + d) > 0 THEN 100 * sum(c) / sum(c + d) END AS completion_pct,
       first(anime_id ORDER BY score DESC, anime_id) AS best_anime_id
FROM (
    SELECT *, unnest(studio_names) AS studio,
           if(status = 'Finished Airing', coalesce(completed, 0), 0) AS c,
           if(status = 'Finished Airing', coalesce(dropped, 0), 0) AS d
    FROM ${staged_titles} LEFT JOIN raw_statistics USING (anime_id)
)
GROUP BY studio
