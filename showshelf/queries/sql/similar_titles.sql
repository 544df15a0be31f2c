SELECT anime_id,
       (row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, similar_id))::INT
           AS position,
       similar_id, similarity
FROM ${title_similarities}
QUALIFY position <= 6
