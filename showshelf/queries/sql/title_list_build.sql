WITH pages AS (
    SELECT crawl_id, page, json_extract(doc, '$.data[*]') AS entries
    FROM ${listing_replies} JOIN ${listing_crawl_stops} USING (crawl_id)
    WHERE page >= 1 AND page < stop_page
), firsts AS (
    SELECT *, (entry ->> 'id')::BIGINT AS anime_id
    FROM (
        SELECT crawl_id, page, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM pages
    )
    WHERE anime_id != 0
    QUALIFY row_number() OVER (PARTITION BY crawl_id, anime_id ORDER BY page, place) = 1
)
SELECT crawl_id, anime_id,
       row_number() OVER (PARTITION BY crawl_id ORDER BY page, place) AS position,
       coalesce(entry ->> 'title', '') AS title,
       coalesce(entry ->> 'title_english', '') AS title_english
FROM firsts
