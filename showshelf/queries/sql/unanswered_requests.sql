SELECT entity, anime_id, page, count(DISTINCT response_id) AS tries,
       last(http_status ORDER BY response_id) AS last_status,
       last(fetched_at ORDER BY response_id) AS last_tried_at,
       coalesce(last_status, 0) NOT IN (400, 404) AS worth_retrying
FROM api_responses
GROUP BY entity, anime_id, page
HAVING count(*) FILTER (http_status = 200) = 0
