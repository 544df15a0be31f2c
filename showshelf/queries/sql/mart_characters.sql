SELECT anime_id, d.title AS anime_title, character_id, name, c.image_url
FROM raw_characters c LEFT JOIN raw_descriptions d USING (anime_id)
