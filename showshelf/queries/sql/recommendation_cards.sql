SELECT picks.*, coalesce(nullif(title_english, ''), title, '') AS label, image_url,
       coalesce(printf('⭐ %.1f', score), '') AS score_text
FROM ${similar_titles} picks
JOIN raw_descriptions titles ON titles.anime_id = similar_id
