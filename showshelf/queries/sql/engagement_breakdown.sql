SELECT anime_id, unnest([1, 2, 3, 4, 5]) AS position,
       unnest(['Watching', 'Completed', 'On Hold', 'Dropped', 'Plan to Watch']) AS label,
       unnest([coalesce(n, 0) FOR n IN [watching, completed, on_hold, dropped, plan_to_watch]])
           AS users
FROM raw_statistics SEMI JOIN raw_descriptions USING (anime_id)
WHERE greatest(watching, completed, on_hold, dropped, plan_to_watch) > 0
