SELECT anime_id, title, title_english, title_japanese, status, airing AS is_airing, score, rank,
       popularity AS popularity_rank, synopsis, year, rating, image_url, airing_start, airing_end,
       anime_type, source, demographics, studios,
       genre_list[1] AS genre_1, genre_list[2] AS genre_2, genre_list[3] AS genre_3,
       theme_list[1] AS theme_1, theme_list[2] AS theme_2,
       watching, completed, on_hold, dropped, plan_to_watch, total AS total_users,
       score_10_pct AS perfect_score_pct,
       total_episodes, scored_episodes, avg_episode_score, filler_count, filler_pct,
       best_episode_id, best_episode_title, best_episode_score,
       year(airing_start)::INT AS airing_year
FROM ${staged_titles}
LEFT JOIN raw_statistics USING (anime_id)
LEFT JOIN ${episode_summary} USING (anime_id)
