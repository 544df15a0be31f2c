SELECT anime_id, poll_id, timezone('UTC', f.polled_at) AS polled_at,
       watching, completed, on_hold, dropped, plan_to_watch, total,
       timezone('UTC', min(f.polled_at) OVER title) AS first_polled_at,
       max(watching) OVER title AS peak_watching
FROM statistics_feed f
WINDOW title AS (PARTITION BY anime_id)
QUALIFY row_number() OVER (title ORDER BY f.polled_at DESC, poll_id DESC) = 1
