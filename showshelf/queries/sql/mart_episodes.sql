SELECT anime_id, d.title AS anime_title, episode_id, e.title AS episode_title, e.score,
       filler AS is_filler
FROM raw_episodes e LEFT JOIN raw_descriptions d USING (anime_id)
