WITH aged AS (
    SELECT *, epoch_us(max(landed_at) OVER ()) - epoch_us(landed_at) >= 90 * 86400000000 AS expired
    FROM landed_files
), both_logs AS (
    FROM api_responses UNION ALL FROM refetch_responses
)
FROM (
    WITH landed_files AS (SELECT * EXCLUDE (expired) FROM aged WHERE NOT expired),
    api_responses AS (FROM both_logs),
    outcomes AS (
        SELECT 'descriptions' AS entity, anime_id, outcome FROM ${ingest_descriptions}
        UNION SELECT 'statistics', anime_id, outcome FROM ${ingest_statistics}
        UNION SELECT 'characters', anime_id, outcome FROM ${ingest_characters}
        UNION SELECT 'episodes', anime_id, outcome FROM ${ingest_episodes}
    ), expiries AS (
        SELECT anime_id, count(*) AS expired, count(*) FILTER (outcome = 'uploaded') AS renewed
        FROM aged LEFT JOIN outcomes USING (entity, anime_id)
        WHERE aged.expired
        GROUP BY anime_id
    )
    SELECT titles.*, coalesce(expired, 0) AS expired_files, coalesce(renewed, 0) AS renewed_files
    FROM ${daily_run} titles LEFT JOIN expiries USING (anime_id)
)
