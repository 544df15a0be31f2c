WITH measures AS (
    SELECT anime_id, genre_names, score, CASE WHEN total >= 0 THEN ln(1 + total) END AS users,
           ln(1 + (SELECT count(*) FROM raw_episodes e WHERE e.anime_id = t.anime_id)) AS episodes
    FROM ${staged_titles} t LEFT JOIN raw_statistics USING (anime_id)
), vocabulary AS (
    SELECT list_sort(list_distinct(flatten(list(genre_names)))) AS genres FROM measures
)
SELECT anime_id,
       coalesce((score - avg(score) OVER ()) / nullif(stddev_pop(score) OVER (), 0), 0) AS score_z,
       coalesce((users - avg(users) OVER ()) / nullif(stddev_pop(users) OVER (), 0), 0) AS users_z,
       coalesce((episodes - avg(episodes) OVER ()) / nullif(stddev_pop(episodes) OVER (), 0), 0)
           AS episodes_z,
       score IS NULL AS score_missing,
       list_sort([list_position(genres, g) - 1 FOR g IN genre_names]) AS genre_indexes
FROM measures, vocabulary
