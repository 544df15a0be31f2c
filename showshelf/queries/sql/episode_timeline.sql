SELECT anime_id, if(filler, 'Filler', 'Canon') AS trace,
       row_number() OVER (PARTITION BY anime_id, filler ORDER BY episode_id, score, title)
           AS position,
       episode_id, title AS episode_title, score
FROM ${series_episodes}
WHERE score > 0 AND filler IS NOT NULL
