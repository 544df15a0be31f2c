WITH weeks AS (
    SELECT date_trunc('week', timezone('UTC', polled_at))::DATE AS week_start, anime_type, anime_id,
           first(total ORDER BY polled_at, poll_id) AS opening,
           last(total ORDER BY polled_at, poll_id) AS closing
    FROM statistics_feed JOIN raw_descriptions USING (anime_id)
    WHERE total IS NOT NULL AND anime_type IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, anime_type,
       (row_number() OVER (
           PARTITION BY week_start, anime_type ORDER BY closing - opening DESC, anime_id))::INT
           AS position,
       anime_id, closing - opening AS users_gained,
       CASE WHEN opening > 0 THEN 100 * (closing - opening) / opening END AS growth_pct
FROM weeks
WHERE closing > opening
QUALIFY position <= 10
