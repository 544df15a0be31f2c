SELECT source, count(*) AS titles, avg(score) AS mean_score, median(score) AS median_score,
       avg(perfect_score_pct) AS mean_perfect_pct,
       coalesce(sum(total_episodes), 0)::BIGINT AS episodes,
       100 * sum(filler_count) / sum(total_episodes) AS filler_pct
FROM ${mart_anime}
GROUP BY source
