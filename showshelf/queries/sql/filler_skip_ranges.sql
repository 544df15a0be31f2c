WITH skippable AS (
    SELECT anime_id, episode_id,
           episode_id - row_number() OVER (PARTITION BY anime_id ORDER BY episode_id) AS run
    FROM raw_episodes
    WHERE episode_id >= 1
    GROUP BY anime_id, episode_id
    HAVING count(*) FILTER (filler) > 0 AND count(*) FILTER (NOT filler) = 0
)
SELECT anime_id, row_number() OVER (PARTITION BY anime_id ORDER BY run) AS run_number,
       min(episode_id) AS first_episode, max(episode_id) AS last_episode, count(*) AS episodes
FROM skippable
GROUP BY anime_id, run
