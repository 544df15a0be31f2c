WITH tokens AS (
    SELECT anime_id, popularity,
           regexp_extract_all(
               lower(coalesce(title, '')), '(?s)[\pL\pM\p{Nd}\p{Nl}\p{Pc}]+|.') AS parts
    FROM raw_descriptions
), stems AS (
    SELECT anime_id, popularity,
           coalesce(array_to_string([
               part FOR part IN parts
               IF NOT regexp_full_match(part, '\p{Nd}+(st|nd|rd|th)|season|part|chapter|the|movie')
           ], ''), '') AS stem
    FROM tokens
), keyed AS (
    SELECT anime_id, popularity,
           stem.regexp_extract('^[^:–-]*')
               .regexp_replace('^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
               .regexp_replace('[^a-z0-9\s\v\x{85}\pZ]+$', '')
               .regexp_replace('[\s\v\x{85}\pZ]\p{Nd}+$', '')
               .regexp_replace('[\s\v\x{85}\pZ]+$', '') AS series_key
    FROM stems
)
SELECT anime_id, series_key, count(*) OVER (PARTITION BY series_key) AS series_size,
       first(anime_id) OVER (PARTITION BY series_key ORDER BY popularity, anime_id) AS lead_id
FROM keyed
