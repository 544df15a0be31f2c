WITH listed AS (FROM ${title_list_build})
SELECT anime_id, 'untracked' AS difference, count(*) AS crawls, min(position) AS best_position
FROM listed ANTI JOIN tracked_titles USING (anime_id)
GROUP BY anime_id
UNION ALL
SELECT DISTINCT anime_id, 'unlisted', 0, NULL
FROM tracked_titles ANTI JOIN listed USING (anime_id)
