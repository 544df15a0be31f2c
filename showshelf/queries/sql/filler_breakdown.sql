SELECT *, 100 * episodes / total_episodes AS share_pct
FROM (
    SELECT anime_id, unnest(['Canon', 'Filler']) AS label,
           unnest([count(*) FILTER (filler IS NOT TRUE), count(*) FILTER (filler)]) AS episodes,
           count(*) AS total_episodes
    FROM ${series_episodes}
    GROUP BY anime_id
)
