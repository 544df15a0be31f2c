WITH entries AS (
    SELECT anime_id, e, row_number() OVER (PARTITION BY anime_id ORDER BY page, place) AS position
    FROM (
        SELECT anime_id, page, unnest(entries) AS e, generate_subscripts(entries, 1) AS place
        FROM ${full_episode_pages}
        WHERE is_read
    )
)
SELECT t.anime_id,
       CASE WHEN landed THEN 'skipped' WHEN position IS NULL THEN 'failed'
            ELSE 'uploaded' END AS outcome,
       position, (e ->> 'id')::BIGINT AS episode_id, e ->> 'title' AS title,
       (e ->> 'score')::DOUBLE AS score, (e ->> 'filler')::BOOLEAN AS filler
FROM ${tracked_replies} t
LEFT JOIN entries ON entries.anime_id = if(landed, NULL, t.anime_id)
WHERE entity = 'episodes'
