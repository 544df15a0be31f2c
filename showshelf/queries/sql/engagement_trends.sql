WITH closing AS (
    SELECT *, timezone('UTC', polled_at)::DATE AS poll_date
    FROM statistics_feed
    WHERE total IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY anime_id, poll_date ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT anime_id, poll_date, total AS total_users, watching,
       total - lag(total) OVER by_day AS total_change,
       (poll_date - lag(poll_date) OVER by_day)::INT AS days_since_previous,
       avg(watching) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS watching_avg_7d
FROM closing
WINDOW by_day AS (PARTITION BY anime_id ORDER BY poll_date)
