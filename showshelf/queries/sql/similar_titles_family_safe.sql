SELECT anime_id,
       (row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, similar_id))::INT
           AS position,
       similar_id, similar_rating, similarity
FROM ${title_similarities}
WHERE similar_rating IN ('G', 'PG')
QUALIFY position <= 6
