SELECT anime_id,
       doc ->> 'title' AS title,
       doc ->> 'title_english' AS title_english,
       doc ->> 'title_japanese' AS title_japanese,
       doc ->> 'status' AS status,
       (doc ->> 'airing')::BOOLEAN AS airing,
       (doc ->> 'score')::DOUBLE AS score,
       (doc ->> 'rank')::BIGINT AS rank,
       (doc ->> 'popularity')::BIGINT AS popularity,
       doc ->> 'synopsis' AS synopsis,
       (doc ->> 'year')::BIGINT AS year,
       doc ->> 'rating' AS rating,
       doc ->> 'image_url' AS image_url,
       doc ->> 'airing_start' AS airing_start,
       doc ->> 'airing_end' AS airing_end,
       doc ->> 'studios' AS studios,
       doc ->> 'genres' AS genres,
       doc ->> 'themes' AS themes,
       doc ->> 'anime_type' AS anime_type,
       doc ->> 'source' AS source,
       doc ->> 'demographics' AS demographics
FROM ${landed_documents}
WHERE entity = 'descriptions' AND doc IS NOT NULL
