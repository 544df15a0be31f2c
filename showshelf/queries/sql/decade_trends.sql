WITH totals AS (
    SELECT (floor(coalesce(year, year(airing_start)) / 10) * 10)::BIGINT AS decade, anime_type,
           count(*) AS titles, avg(score) AS mean_score, avg(total) AS mean_users
    FROM ${staged_titles} LEFT JOIN raw_statistics USING (anime_id)
    WHERE coalesce(year, year(airing_start)) IS NOT NULL
    GROUP BY ALL
)
SELECT t.decade, t.anime_type, t.titles,
       100 * t.titles / sum(t.titles) OVER (PARTITION BY t.decade) AS share_pct,
       t.mean_score, t.mean_users, t.titles - coalesce(p.titles, 0) AS titles_change
FROM totals t
LEFT JOIN totals p ON p.decade = t.decade - 10 AND p.anime_type IS NOT DISTINCT FROM t.anime_type
