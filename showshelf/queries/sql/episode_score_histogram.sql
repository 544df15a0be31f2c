WITH scored AS (
    SELECT anime_id, s, min(s) OVER title AS lo, max(s) OVER title AS hi,
           avg(score) OVER title AS mean_score
    FROM (SELECT anime_id, score, round(score * 100)::BIGINT AS s FROM ${series_episodes})
    WHERE score > 0
    WINDOW title AS (PARTITION BY anime_id)
)
SELECT anime_id, bin, (lo + bin * (hi - lo) / 15) / 100 AS bin_low,
       (lo + (bin + 1) * (hi - lo) / 15) / 100 AS bin_high, count(*) AS episodes, mean_score
FROM (SELECT *, if(hi = lo, 0, least(14, 15 * (s - lo) // (hi - lo)))::INT AS bin FROM scored)
GROUP BY ALL
