SELECT *, NOT has_description AND (has_statistics OR episode_rows + character_rows > 0) AS is_orphan
FROM (
    SELECT anime_id,
           anime_id IN (SELECT anime_id FROM tracked_titles) AS is_tracked,
           anime_id IN (SELECT anime_id FROM raw_descriptions) AS has_description,
           anime_id IN (SELECT anime_id FROM raw_statistics) AS has_statistics,
           (SELECT count(*) FROM raw_episodes e WHERE e.anime_id = ids.anime_id) AS episode_rows,
           (SELECT count(*) FROM raw_characters c WHERE c.anime_id = ids.anime_id) AS character_rows
    FROM (
        SELECT anime_id FROM tracked_titles
        UNION SELECT anime_id FROM raw_descriptions
        UNION SELECT anime_id FROM raw_statistics
        UNION SELECT anime_id FROM raw_episodes
        UNION SELECT anime_id FROM raw_characters
    ) ids
)
