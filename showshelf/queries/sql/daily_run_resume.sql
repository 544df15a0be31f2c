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
), sizes (asset, row_count) AS (
    SELECT 'dim_anime', count(*) FROM tracked_titles
    UNION ALL
    SELECT 'landed_' || entity,
           uploaded
           + (SELECT count(DISTINCT anime_id) FROM landed_files f WHERE f.entity = c.entity)
    FROM ${ingest_counters} c
    UNION ALL
    SELECT unnest(['raw_descriptions', 'int_anime_base', 'mart_anime']), count(*)
    FROM raw_descriptions
    UNION ALL SELECT 'raw_statistics', count(*) FROM raw_statistics
    UNION ALL SELECT unnest(['raw_characters', 'mart_characters']), count(*) FROM raw_characters
    UNION ALL SELECT unnest(['raw_episodes', 'mart_episodes']), count(*) FROM raw_episodes
    UNION ALL SELECT 'int_episode_agg', count(DISTINCT anime_id) FROM raw_episodes
)
SELECT asset, row_count, if(regexp_matches(asset, '^(int|mart)_'), 2, 1) AS finished_in
FROM sizes
