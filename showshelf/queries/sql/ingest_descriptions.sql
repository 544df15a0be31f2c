WITH judged AS (
    SELECT anime_id, doc -> 'data' AS d,
           CASE WHEN landed THEN 'skipped'
                WHEN json_type(doc, '$.data.aired') = 'OBJECT'
                     AND json_exists(doc, '$.data.images.jpg.large_image_url')
                     AND list_bool_and([
                         NOT json_exists(doc, '$.data.' || k)
                         OR (json_type(doc, '$.data.' || k) = 'ARRAY' AND len([
                             e FOR e IN json_extract(json_extract(doc, '$.data.' || k), '$[*]')
                             IF (e ->> 'name') IS NULL]) = 0)
                         FOR k IN ['studios', 'genres', 'themes', 'demographics']])
                    THEN 'uploaded'
                ELSE 'failed' END AS outcome
    FROM ${tracked_replies}
    WHERE entity = 'descriptions'
)
SELECT anime_id, outcome,
       d ->> 'title' AS title, d ->> 'title_english' AS title_english,
       d ->> 'title_japanese' AS title_japanese, d ->> 'status' AS status,
       (d ->> 'airing')::BOOLEAN AS airing, (d ->> 'score')::DOUBLE AS score,
       (d ->> 'rank')::BIGINT AS rank, (d ->> 'popularity')::BIGINT AS popularity,
       d ->> 'synopsis' AS synopsis, (d ->> 'year')::BIGINT AS year, d ->> 'rating' AS rating,
       d ->> '$.images.jpg.large_image_url' AS image_url,
       d ->> '$.aired.from' AS airing_start, d ->> '$.aired.to' AS airing_end,
       coalesce(array_to_string(d ->> '$.studios[*].name', ', '), '') AS studios,
       coalesce(array_to_string(d ->> '$.genres[*].name', ', '), '') AS genres,
       coalesce(array_to_string(d ->> '$.themes[*].name', ', '), '') AS themes,
       d ->> 'type' AS anime_type, d ->> 'source' AS source,
       coalesce(array_to_string(d ->> '$.demographics[*].name', ', '), '') AS demographics
FROM judged
WHERE outcome = 'uploaded'
UNION ALL BY NAME
SELECT anime_id, outcome FROM judged WHERE outcome != 'uploaded'
