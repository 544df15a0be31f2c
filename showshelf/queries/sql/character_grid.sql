SELECT anime_id,
       (row_number() OVER (PARTITION BY anime_id ORDER BY character_id, name, image_url))::INT
           AS position,
       character_id,
       if(contains(name, ', '),
          name[strpos(name, ', ') + 2:] || ' ' || left(name, strpos(name, ', ') - 1),
          name) AS display_name,
       image_url
FROM raw_characters
QUALIFY position <= 12
