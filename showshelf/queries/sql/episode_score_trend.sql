SELECT anime_id, count(*) AS scored_episodes,
       min(episode_id) AS first_episode, max(episode_id) AS last_episode,
       covar_pop(score, episode_id) / var_pop(episode_id) AS slope,
       slope * (last_episode - first_episode) AS fitted_change
FROM raw_episodes
WHERE score > 0 AND episode_id >= 1
GROUP BY anime_id
HAVING count(DISTINCT episode_id) > 1
