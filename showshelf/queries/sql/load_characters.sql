SELECT anime_id, (e ->> 'character_id')::BIGINT AS character_id, e ->> 'name' AS name,
       e ->> 'image_url' AS image_url
FROM (
    SELECT anime_id, unnest(json_extract(doc, '$.characters[*]')) AS e
    FROM ${landed_documents}
    WHERE entity = 'characters'
)
