WITH totals AS (
    SELECT anime_id, count(*) FILTER (is_read) AS pages_read,
           coalesce(sum(len(entries)) FILTER (is_read), 0)::BIGINT AS episodes_read,
           count(*) FILTER (NOT is_read) AS stranded_pages
    FROM (SELECT DISTINCT anime_id FROM api_responses WHERE entity = 'episodes')
    LEFT JOIN ${full_episode_pages} USING (anime_id)
    GROUP BY anime_id
), stops AS (
    SELECT t.*,
           CASE WHEN json_type(r.doc, '$.data') = 'ARRAY' THEN 'end'
                WHEN r.page IS NOT NULL THEN 'bad_body'
                WHEN EXISTS (FROM api_responses a WHERE a.entity = 'episodes'
                             AND a.anime_id = t.anime_id AND a.page = pages_read + 1)
                    THEN 'no_reply'
                ELSE 'not_requested' END AS stop_reason
    FROM totals t
    LEFT JOIN ${api_replies} r
        ON r.entity = 'episodes' AND r.anime_id = t.anime_id AND r.page = pages_read + 1
)
SELECT anime_id, pages_read, episodes_read, stop_reason, stop_reason = 'end' AS is_complete,
       stranded_pages
FROM stops
