SELECT anime_id, title, title_english, title_japanese, status, airing AS is_airing, score, rank,
       popularity AS popularity_rank, synopsis, year, rating, image_url, airing_start, airing_end,
       studios, genres, themes, anime_type, source, demographics
FROM ${staged_titles}
