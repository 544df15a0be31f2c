WITH earlier AS MATERIALIZED ${mart_rows}, later AS MATERIALIZED (
    WITH raw_descriptions AS ${load_descriptions}, raw_statistics AS ${load_statistics},
         raw_characters AS ${load_characters}, raw_episodes AS ${load_episodes}
    FROM ${mart_rows}
), unmatched AS (
    SELECT table_name, anime_id,
           count(*) FILTER (is_new) AS rows_added, count(*) FILTER (NOT is_new) AS rows_removed,
           any_value(fields) FILTER (is_new) AS new_row,
           any_value(fields) FILTER (NOT is_new) AS old_row
    FROM (
        SELECT *, true AS is_new FROM (FROM later EXCEPT ALL FROM earlier)
        UNION ALL
        SELECT *, false FROM (FROM earlier EXCEPT ALL FROM later)
    )
    GROUP BY table_name, anime_id
)
SELECT table_name, anime_id,
       CASE WHEN (table_name, anime_id) NOT IN (SELECT (table_name, anime_id) FROM earlier)
                THEN 'added'
            WHEN (table_name, anime_id) NOT IN (SELECT (table_name, anime_id) FROM later)
                THEN 'removed'
            ELSE 'changed' END AS change_type,
       rows_added, rows_removed,
       CASE WHEN table_name = 'mart_anime' AND rows_added = rows_removed
            THEN list_sort([name FOR name IN json_keys(new_row)
                            IF json_extract(new_row, name) != json_extract(old_row, name)])
            ELSE [] END AS changed_columns
FROM unmatched
