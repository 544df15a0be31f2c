WITH RECURSIVE links AS (
    SELECT DISTINCT a.anime_id AS source, b.anime_id AS target
    FROM raw_characters a JOIN raw_characters b USING (character_id)
), labels (anime_id, franchise_id) USING KEY (anime_id) AS (
    SELECT anime_id, anime_id
    FROM (SELECT anime_id FROM raw_characters UNION SELECT anime_id FROM raw_descriptions)
    UNION ALL
    SELECT target, min(changed.franchise_id)
    FROM labels changed
    JOIN links ON source = changed.anime_id
    JOIN recurring.labels known ON known.anime_id = target
    WHERE changed.franchise_id < known.franchise_id
    GROUP BY target
)
SELECT anime_id, franchise_id, count(*) OVER (PARTITION BY franchise_id) AS franchise_size
FROM labels
