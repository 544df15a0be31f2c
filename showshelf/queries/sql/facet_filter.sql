SELECT state_id, anime_id,
       row_number() OVER (PARTITION BY state_id ORDER BY popularity, anime_id) AS position
FROM (SELECT state_id, anime_id, popularity FROM filter_states, raw_descriptions)
ANTI JOIN ${failed_facets} USING (state_id, anime_id)
