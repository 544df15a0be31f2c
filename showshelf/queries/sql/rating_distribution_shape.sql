WITH ratings AS (
    SELECT anime_id, score, votes AS n, sum(votes) OVER title AS all_votes,
           sum(score * votes) OVER title / sum(votes) OVER title AS mean,
           sum(votes) OVER (title ORDER BY score) AS up_to
    FROM ${score_votes_long}
    WHERE votes > 0
    WINDOW title AS (PARTITION BY anime_id)
)
SELECT anime_id, all_votes::BIGINT AS votes, mean AS mean_rating,
       sqrt(sum(n * (score - mean) ^ 2) / all_votes) AS stddev_rating,
       CASE WHEN count(*) > 1
            THEN round(sum(n * (score - mean) ^ 3) / all_votes / stddev_rating ^ 3, 6) END
           AS skewness,
       min(score) FILTER (2 * up_to >= all_votes) AS median_rating,
       first(score ORDER BY n DESC, score DESC) AS modal_rating,
       100 * sum(if(score IN (1, 10), n, 0)) / all_votes AS extreme_pct
FROM ratings
GROUP BY anime_id, all_votes, mean
