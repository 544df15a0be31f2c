WITH casts AS (
    SELECT *, json_extract(doc, '$.data[*]') AS entries,
           [e FOR e IN json_extract(doc, '$.data[*]') IF (e ->> 'role') = 'Main'] AS leads
    FROM ${tracked_replies}
    WHERE entity = 'characters'
), judged AS (
    SELECT anime_id, leads,
           CASE WHEN landed THEN 'skipped'
                WHEN json_type(doc, '$.data') = 'ARRAY'
                     AND len([e FOR e IN entries IF NOT json_exists(e, '$.role')]) = 0
                     AND len([e FOR e IN leads
                              IF NOT (json_exists(e, '$.character.id')
                                      AND json_exists(e, '$.character.name')
                                      AND json_exists(e, '$.character.images.jpg.image_url'))]) = 0
                    THEN 'uploaded'
                ELSE 'failed' END AS outcome
    FROM casts
)
SELECT anime_id, outcome, position, (e ->> '$.character.id')::BIGINT AS character_id,
       e ->> '$.character.name' AS name, e ->> '$.character.images.jpg.image_url' AS image_url
FROM (
    SELECT anime_id, outcome, unnest(leads) AS e, generate_subscripts(leads, 1) AS position
    FROM judged
    WHERE outcome = 'uploaded'
)
UNION ALL BY NAME
SELECT anime_id, outcome FROM judged WHERE outcome != 'uploaded' OR len(leads) = 0
