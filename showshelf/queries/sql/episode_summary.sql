WITH totals AS (
    SELECT anime_id, count(*) AS total_episodes, count(score) AS scored_episodes,
           count(*) FILTER (filler) AS filler_count,
           sum((score::DECIMAL(18, 6) * 1000000)::HUGEINT) AS millionths
    FROM raw_episodes
    GROUP BY anime_id
), best AS (
    FROM raw_episodes
    QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY score DESC, episode_id, title) = 1
)
SELECT anime_id, total_episodes, scored_episodes,
       sign(millionths) * ((abs(millionths) + 5000 * scored_episodes) // (10000 * scored_episodes))
           / 100 AS avg_episode_score,
       filler_count,
       ((2000 * filler_count + total_episodes) // (2 * total_episodes)) / 10 AS filler_pct,
       score AS best_episode_score, episode_id AS best_episode_id, title AS best_episode_title
FROM totals JOIN best USING (anime_id)
