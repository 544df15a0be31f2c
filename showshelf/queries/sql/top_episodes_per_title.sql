SELECT anime_id, d.title AS anime_title,
       (row_number() OVER (PARTITION BY anime_id ORDER BY e.score DESC, episode_id))::INT
           AS position,
       episode_id, e.title AS episode_title, e.score
FROM (
    FROM raw_episodes
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY anime_id, episode_id ORDER BY score DESC, title) = 1
) e
LEFT JOIN raw_descriptions d USING (anime_id)
QUALIFY position <= 3
