WITH earlier AS ${similar_titles}, updated AS (
    SELECT anime_id, if(u.update_id IS NULL, v.embedding, u.embedding) AS embedding,
           CASE WHEN v.embedding IS NULL THEN 'new'
                WHEN u.embedding != v.embedding THEN 'changed'
                ELSE 'unchanged' END AS vector_change
    FROM title_vectors v
    FULL JOIN (
        FROM vector_updates
        QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY update_id DESC) = 1
    ) u USING (anime_id)
)
SELECT later.*, earlier.position AS previous_position, vector_change
FROM (
    WITH title_vectors AS (FROM updated WHERE embedding IS NOT NULL) FROM ${similar_titles}
) later
LEFT JOIN earlier USING (anime_id, similar_id)
JOIN updated USING (anime_id)
