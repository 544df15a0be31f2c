SELECT DISTINCT state_id, kind, anime_id, item_id, matched_text, anime_title
FROM (
    SELECT 'episode' AS kind, anime_id, episode_id AS item_id, episode_title AS matched_text,
           anime_title
    FROM ${mart_episodes}
    UNION ALL
    SELECT 'character', anime_id, character_id, name, anime_title FROM ${mart_characters}
)
JOIN ${search_terms} ON contains(lower(matched_text), term)
