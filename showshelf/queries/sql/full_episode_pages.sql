-- The episode pages with entries, and whether all pages before them have entries too.
SELECT anime_id, page, json_extract(doc, '$.data[*]') AS entries,
       page = row_number() OVER (PARTITION BY anime_id ORDER BY page) AS is_read
FROM ${api_replies}
WHERE entity = 'episodes' AND page >= 1 AND json_array_length(doc, '$.data') > 0
