SELECT crawl_id, page, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM listing_pages
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY response_id) = 1
