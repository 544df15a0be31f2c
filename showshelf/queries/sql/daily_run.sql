WITH raw_descriptions AS (
    FROM ${load_descriptions}
    UNION ALL
    SELECT * EXCLUDE (outcome) FROM ${ingest_descriptions} WHERE outcome = 'uploaded'
), raw_statistics AS (
    FROM ${load_statistics}
    UNION ALL
    SELECT * EXCLUDE (outcome) FROM ${ingest_statistics} WHERE outcome = 'uploaded'
), raw_characters AS (
    FROM ${load_characters}
    UNION ALL
    SELECT * EXCLUDE (outcome, position) FROM ${ingest_characters} WHERE position IS NOT NULL
), raw_episodes AS (
    FROM ${load_episodes}
    UNION ALL
    SELECT * EXCLUDE (outcome, position) FROM ${ingest_episodes} WHERE position IS NOT NULL
)
SELECT m.*, (SELECT count(*) FROM raw_characters c WHERE c.anime_id = m.anime_id) AS character_rows
FROM ${mart_anime} m
