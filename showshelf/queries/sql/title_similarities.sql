-- Every title with every candidate of its type from another series.
WITH titles AS MATERIALIZED (
    SELECT anime_id, anime_type, rating, series_key, embedding::DOUBLE[] AS v,
           sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
    FROM raw_descriptions JOIN title_vectors USING (anime_id) JOIN ${series_keys} USING (anime_id)
)
SELECT a.anime_id, b.anime_id AS similar_id, b.rating AS similar_rating,
       if(a.norm * b.norm = 0, 0, round(list_dot_product(a.v, b.v) / (a.norm * b.norm), 6))
           AS similarity
FROM titles a
JOIN titles b
    ON a.series_key != b.series_key
    AND (coalesce(a.anime_type, '') = '' OR a.anime_type = b.anime_type)
