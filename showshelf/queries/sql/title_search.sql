SELECT state_id, anime_id,
       CASE WHEN contains(lower(title), term) THEN 'title'
            WHEN contains(lower(title_english), term) THEN 'title_english'
            WHEN contains(lower(title_japanese), term) THEN 'title_japanese' END AS matched_field,
       row_number() OVER (PARTITION BY state_id ORDER BY popularity, anime_id) AS position
FROM ${search_terms}, raw_descriptions
WHERE matched_field IS NOT NULL
