SELECT year(airing_start)::INT AS airing_year,
       ['winter', 'spring', 'summer', 'fall'][quarter(airing_start)] AS season,
       count(*) AS titles, avg(score) AS mean_score,
       coalesce(sum(total), 0)::BIGINT AS total_users,
       first(anime_id ORDER BY popularity, anime_id) AS lead_id
FROM ${staged_titles} LEFT JOIN raw_statistics USING (anime_id)
WHERE airing_start IS NOT NULL
GROUP BY airing_year, season
