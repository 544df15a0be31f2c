SELECT anime_id, episode_id, anime_type, e.score,
       rank() OVER (PARTITION BY anime_type ORDER BY e.score DESC) AS type_rank,
       100 * cume_dist() OVER (PARTITION BY anime_type ORDER BY e.score) AS type_percentile,
       rank() OVER (PARTITION BY anime_id ORDER BY e.score DESC) AS title_rank
FROM raw_episodes e JOIN raw_descriptions USING (anime_id)
WHERE e.score > 0 AND anime_type IS NOT NULL
