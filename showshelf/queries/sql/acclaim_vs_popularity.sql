SELECT anime_id, anime_type,
       rank() OVER (PARTITION BY anime_type ORDER BY score DESC) AS score_rank,
       rank() OVER (PARTITION BY anime_type ORDER BY total DESC) AS audience_rank,
       audience_rank - score_rank AS rank_gap,
       count(*) OVER (PARTITION BY anime_type) AS type_titles
FROM raw_descriptions JOIN raw_statistics USING (anime_id)
WHERE score IS NOT NULL AND total IS NOT NULL
