WITH casts AS (
    SELECT anime_id, character_id, count(*) OVER (PARTITION BY anime_id) AS size
    FROM (SELECT DISTINCT anime_id, character_id FROM raw_characters WHERE character_id IS NOT NULL)
)
SELECT a.anime_id,
       (row_number() OVER (PARTITION BY a.anime_id ORDER BY count(*) DESC, b.size, b.anime_id))::INT
           AS position,
       b.anime_id AS related_id, count(*) AS shared_characters,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM casts a JOIN casts b ON a.character_id = b.character_id AND a.anime_id != b.anime_id
GROUP BY a.anime_id, b.anime_id, a.size, b.size
QUALIFY position <= 6
