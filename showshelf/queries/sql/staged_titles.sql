-- Descriptions with parsed airing times and their tags and studios as lists.
WITH pieces AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(
                        airing_start,
                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d')
                    THEN timezone('UTC', try_cast(airing_start AS TIMESTAMPTZ)) END AS airing_start,
               CASE WHEN regexp_full_match(
                        airing_end,
                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d')
                    THEN timezone('UTC', try_cast(airing_end AS TIMESTAMPTZ)) END AS airing_end),
           coalesce(string_split(genres, ', ')[1:3], []) AS genre_list,
           coalesce(string_split(themes, ', ')[1:2], []) AS theme_list,
           coalesce([regexp_replace(s, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                     FOR s IN string_split(studios, ',')], []) AS studio_list,
           if(regexp_matches(title_english, '[^\s\v\x{85}\pZ]'), title_english, title)
               AS display_name
    FROM raw_descriptions
)
SELECT *,
       list_distinct([g FOR g IN genre_list IF g != '']) AS genre_names,
       list_distinct([s FOR s IN studio_list IF s != '']) AS studio_names
FROM pieces
