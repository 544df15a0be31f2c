WITH wanted AS (SELECT DISTINCT crawl_id, unnest(range(1, 22)) AS page FROM listing_pages)
SELECT w.crawl_id, w.page::INT AS stop_page,
       CASE WHEN w.page > 20 THEN 'page_limit'
            WHEN json_type(r.doc, '$.data') = 'ARRAY' THEN 'end'
            WHEN r.page IS NOT NULL THEN 'bad_body'
            WHEN EXISTS (FROM listing_pages l WHERE l.crawl_id = w.crawl_id AND l.page = w.page)
                THEN 'no_reply'
            ELSE 'not_requested' END AS stop_reason
FROM wanted w
LEFT JOIN ${listing_replies} r ON r.crawl_id = w.crawl_id AND r.page = w.page
WHERE w.page > 20 OR coalesce(json_array_length(r.doc, '$.data'), 0) = 0
QUALIFY row_number() OVER (PARTITION BY w.crawl_id ORDER BY w.page) = 1
