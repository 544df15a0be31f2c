SELECT *, CASE WHEN episodes >= 2 AND duration_days >= 0
               THEN duration_days / (episodes - 1) END AS days_per_episode
FROM (
    SELECT anime_id, airing_end::DATE - airing_start::DATE AS duration_days,
           (SELECT count(DISTINCT episode_id) FROM raw_episodes e
            WHERE e.anime_id = t.anime_id AND episode_id > 0) AS episodes
    FROM ${staged_titles} t
    WHERE airing_start IS NOT NULL AND airing_end IS NOT NULL
)
