WITH polls AS (
    SELECT *, timezone('UTC', polled_at)::DATE AS poll_date,
           row_number() OVER (
               PARTITION BY anime_id, poll_date ORDER BY polled_at DESC, poll_id DESC) = 1 AS closes
    FROM statistics_feed
)
SELECT poll_date, if(genre_list[1] != '', genre_list[1], '(none)') AS genre,
       count(DISTINCT poll_id) AS polls, count(DISTINCT anime_id) AS titles,
       coalesce(sum(watching) FILTER (closes), 0)::BIGINT AS watching,
       coalesce(sum(total) FILTER (closes), 0)::BIGINT AS total_users
FROM polls LEFT JOIN ${staged_titles} USING (anime_id)
GROUP BY ALL
