SELECT 'snapshot' AS backend, * FROM ${requested_titles}
UNION ALL
FROM (
    WITH raw_descriptions AS ${load_descriptions}, raw_statistics AS ${load_statistics},
         raw_characters AS ${load_characters}, raw_episodes AS ${load_episodes}
    SELECT 'warehouse', * FROM ${requested_titles}
)
