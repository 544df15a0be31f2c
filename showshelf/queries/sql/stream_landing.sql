SELECT entity, anime_id, page, response_id, timezone('UTC', fetched_at) AS fetched_at,
       strlen(body) AS body_bytes
FROM api_responses ANTI JOIN landed_files USING (entity, anime_id)
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') != 'NULL' END
QUALIFY row_number() OVER (PARTITION BY entity, anime_id, page ORDER BY response_id) = 1
