-- The first response with status 200 to each request, with its JSON if that is valid.
SELECT entity, anime_id, page, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM api_responses
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY entity, anime_id, page ORDER BY response_id) = 1
