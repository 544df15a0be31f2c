SELECT character_id, count(*) AS titles,
       first(anime_id ORDER BY airing_start, anime_id) AS debut_id,
       avg(score) AS mean_score, coalesce(sum(total), 0)::BIGINT AS total_users
FROM (SELECT DISTINCT anime_id, character_id FROM raw_characters WHERE character_id IS NOT NULL)
JOIN ${staged_titles} USING (anime_id)
LEFT JOIN raw_statistics USING (anime_id)
GROUP BY character_id
HAVING count(*) > 1
