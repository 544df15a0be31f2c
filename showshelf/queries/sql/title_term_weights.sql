WITH counts AS (
    SELECT anime_id, term, count(*) AS term_count
    FROM (
        SELECT anime_id, unnest(regexp_extract_all(lower(feature_text), '[\pL\pN]+')) AS term
        FROM ${feature_text}
    )
    GROUP BY ALL
), weighted AS (
    SELECT *, term_count * ln(((SELECT count(*) FROM raw_descriptions) + 1)
                              / (count(*) OVER (PARTITION BY term) + 1)) AS raw
    FROM counts
)
SELECT anime_id, term, term_count,
       if(raw = 0, 0, raw / sqrt(sum(raw * raw) OVER (PARTITION BY anime_id))) AS weight
FROM weighted
