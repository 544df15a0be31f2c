WITH figures AS (
    SELECT anime_id,
           least(watching, completed, on_hold, dropped, plan_to_watch, total,
                 least(*COLUMNS('_votes$'))) AS lowest,
           coalesce(list_sum([watching, completed, on_hold, dropped, plan_to_watch]), 0) - total
               AS excess,
           round(list_sum(list_value(*COLUMNS('_pct$'))), 6) AS shares
    FROM raw_statistics
)
SELECT anime_id, 'negative_count' AS rule_name, lowest::DOUBLE AS observed
FROM figures WHERE lowest < 0
UNION ALL SELECT anime_id, 'total_below_sum', excess::DOUBLE FROM figures WHERE excess > 0
UNION ALL SELECT anime_id, 'pct_sum', shares FROM figures WHERE shares < 99 OR shares > 101
