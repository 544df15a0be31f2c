SELECT anime_id, display_name,
       coalesce(strftime(airing_start, '%b %Y'), '—') AS start_badge,
       if(anime_type != '', anime_type, '—') AS type_badge,
       if(studios != '', studios, '—') AS studio_badge,
       if(rating != '', rating, '—') AS rating_badge,
       coalesce(airing, false) AS on_air,
       [chip FOR chip IN list_concat(genre_list, theme_list) IF chip != ''] AS chips,
       replace(regexp_replace(regexp_replace(
           nullif(synopsis, ''),
           '[\s\v\x{85}\pZ]*\[Written by [A-Za-z]+ Rewrite\][\s\v\x{85}\pZ]*', '', 'g'),
           '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), chr(10), '<br>') AS synopsis_html
FROM ${staged_titles}
