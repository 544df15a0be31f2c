WITH outcomes AS (
    SELECT 'descriptions' AS entity, anime_id, outcome FROM ${ingest_descriptions}
    UNION SELECT 'statistics', anime_id, outcome FROM ${ingest_statistics}
    UNION SELECT 'characters', anime_id, outcome FROM ${ingest_characters}
    UNION SELECT 'episodes', anime_id, outcome FROM ${ingest_episodes}
)
SELECT entity,
       count(*) FILTER (outcome = 'uploaded') AS uploaded,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'failed' AND NOT answered) AS unanswered
FROM (SELECT unnest(['descriptions', 'statistics', 'characters', 'episodes']) AS entity)
LEFT JOIN (FROM outcomes JOIN ${tracked_replies} USING (entity, anime_id)) USING (entity)
GROUP BY entity
