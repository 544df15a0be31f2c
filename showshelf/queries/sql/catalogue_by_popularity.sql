SELECT anime_id, row_number() OVER (ORDER BY popularity, anime_id) AS position,
       row_number() OVER (ORDER BY total DESC, anime_id) AS audience_position,
       display_name, total AS total_users
FROM ${staged_titles} LEFT JOIN raw_statistics USING (anime_id)
