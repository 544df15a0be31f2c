WITH names AS (
    SELECT anime_id, list(display_name ORDER BY position) AS names
    FROM ${character_grid} GROUP BY anime_id
), cards AS (
    SELECT anime_id, list(similar_id ORDER BY position) AS ids,
           list(label ORDER BY position) AS labels, list(score_text ORDER BY position) AS scores
    FROM ${recommendation_cards} GROUP BY anime_id
), means AS (
    SELECT anime_id,
           (2 * sum(round(score * 100)::BIGINT) + count(*)) // (2 * count(*)) AS hundredths
    FROM ${series_episodes} WHERE score > 0 GROUP BY anime_id
)
SELECT anime_id, page.display_name, start_badge, chips, score_text,
       CASE WHEN completion_pct IS NOT NULL
            THEN printf('%.1f%%', coalesce(completed, 0) / list_sum([completed, dropped]) * 100)
       END AS completion_text,
       best_episode_text, coalesce(names.names, []) AS character_names,
       engagement_bars, timeline_points, filler_slices,
       printf('Avg: %.2f', hundredths / 100) AS average_text,
       coalesce(ids, []) AS card_ids, coalesce(labels, []) AS card_labels,
       coalesce(scores, []) AS card_scores
FROM ${dashboard_publish} page
JOIN ${title_header} USING (anime_id)
JOIN ${title_scorecards} USING (anime_id)
LEFT JOIN raw_statistics USING (anime_id)
LEFT JOIN names USING (anime_id)
LEFT JOIN cards USING (anime_id)
LEFT JOIN means USING (anime_id)
