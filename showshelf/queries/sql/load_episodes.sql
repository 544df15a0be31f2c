SELECT anime_id, (e ->> 'episode_id')::BIGINT AS episode_id, e ->> 'title' AS title,
       (e ->> 'score')::DOUBLE AS score, (e ->> 'filler')::BOOLEAN AS filler
FROM (
    SELECT anime_id, unnest(json_extract(doc, '$.episodes[*]')) AS e
    FROM ${landed_documents}
    WHERE entity = 'episodes'
)
