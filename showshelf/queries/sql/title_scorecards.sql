SELECT anime_id,
       coalesce(round(coalesce(avg_episode_score, score)::DECIMAL(18, 6), 2)::VARCHAR, '—')
           AS score_text,
       if(popularity_rank != 0, '#' || popularity_rank, '—') AS popularity_text,
       CASE WHEN watching >= 1000000 THEN printf('%.1fM', round_even(watching / 100000, 0) / 10)
            WHEN watching >= 1000 THEN printf('%.0fK', round_even(watching / 1000, 0))
            ELSE coalesce(watching::VARCHAR, '—') END AS watching_text,
       coalesce(total_episodes::VARCHAR, '—') AS episodes_text,
       CASE WHEN status = 'Finished Airing' AND list_sum([completed, dropped]) > 0
            THEN 100 * coalesce(completed, 0) / list_sum([completed, dropped])
       END AS completion_pct,
       if(best_episode_title != '', best_episode_title, '—') AS best_episode_text
FROM ${mart_anime}
