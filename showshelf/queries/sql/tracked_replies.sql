-- Each tracked title and entity: whether it is landed, and the reply to its first page.
SELECT t.anime_id, t.entity, r.doc, r.anime_id IS NOT NULL AS answered,
       EXISTS (FROM landed_files f WHERE f.entity = t.entity AND f.anime_id = t.anime_id) AS landed
FROM (
    SELECT DISTINCT anime_id,
           unnest(['descriptions', 'statistics', 'characters', 'episodes']) AS entity
    FROM tracked_titles
) t
LEFT JOIN ${api_replies} r ON r.anime_id = t.anime_id AND r.entity = t.entity AND r.page = 1
