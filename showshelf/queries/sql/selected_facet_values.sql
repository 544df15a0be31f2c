FROM (
    SELECT state_id, 'genre' AS facet, unnest(genres) AS value FROM filter_states
    UNION SELECT state_id, 'theme', unnest(themes) FROM filter_states
    UNION SELECT state_id, 'studio', unnest(studios) FROM filter_states
    UNION SELECT state_id, 'type', unnest(anime_types) FROM filter_states
)
WHERE value IS NOT NULL
