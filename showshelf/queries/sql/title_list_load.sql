SELECT anime_id, nullif(title, '') AS title, nullif(title_english, '') AS title_english
FROM tracked_titles
