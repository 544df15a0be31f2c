WITH requested AS (FROM raw_descriptions SEMI JOIN tracked_titles USING (anime_id))
SELECT anime_id, 'title' AS section, NULL::BIGINT AS item_id, title AS label, score, image_url
FROM requested
UNION ALL
SELECT anime_id, 'character', character_id, name, NULL, image_url
FROM raw_characters SEMI JOIN requested USING (anime_id)
UNION ALL
SELECT anime_id, 'episode', episode_id, title, score, NULL
FROM raw_episodes SEMI JOIN requested USING (anime_id)
