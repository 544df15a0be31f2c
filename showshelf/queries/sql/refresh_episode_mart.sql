WITH refreshed AS (FROM ${landed_documents} WHERE entity = 'episodes' AND doc IS NOT NULL)
SELECT anime_id, d.title AS anime_title, episode_id, e.title AS episode_title, e.score,
       filler AS is_filler, refreshed
FROM (
    SELECT *, true AS refreshed FROM ${load_episodes}
    UNION ALL
    SELECT *, false FROM raw_episodes ANTI JOIN refreshed USING (anime_id)
) e
LEFT JOIN raw_descriptions d USING (anime_id)
