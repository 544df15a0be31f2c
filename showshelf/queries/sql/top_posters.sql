SELECT (row_number() OVER (ORDER BY popularity, anime_id))::INT AS position, anime_id, image_url
FROM raw_descriptions
QUALIFY position <= 20 AND image_url IS NOT NULL
