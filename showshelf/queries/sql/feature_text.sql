SELECT anime_id,
       regexp_replace(
           concat(synopsis, ' ', g, ' ', g, ' ', g, ' ', t, ' ', t, ' ', t, ' ', studios),
           '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS feature_text
FROM (
    SELECT *, array_to_string(genre_list, ' ') AS g, array_to_string(theme_list, ' ') AS t
    FROM ${staged_titles}
)
