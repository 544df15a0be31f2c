SELECT anime_id,
       CASE WHEN anime_id NOT IN (SELECT anime_id FROM raw_descriptions) THEN 'unknown'
            WHEN anime_id NOT IN (SELECT anime_id FROM title_vectors) THEN 'no_vector'
            WHEN position IS NULL THEN 'no_candidates'
            ELSE 'found' END AS outcome,
       position, similar_id, similarity
FROM (SELECT DISTINCT anime_id FROM tracked_titles)
LEFT JOIN ${similar_titles} USING (anime_id)
