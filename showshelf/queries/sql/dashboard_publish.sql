WITH episodes AS ${series_episodes}, bars AS ${engagement_breakdown}
SELECT anime_id, display_name, coalesce(anime_type IN ('TV', 'ONA'), false) AS is_episodic,
       least(12, (SELECT count(*) FROM raw_characters c WHERE c.anime_id = t.anime_id))
           AS character_cards,
       (SELECT count(*) FROM bars b WHERE b.anime_id = t.anime_id) AS engagement_bars,
       (SELECT count(*) FROM episodes e WHERE e.anime_id = t.anime_id AND e.score > 0)
           AS histogram_episodes,
       (SELECT count(filler) FROM episodes e WHERE e.anime_id = t.anime_id AND e.score > 0)
           AS timeline_points,
       if(anime_id IN (SELECT anime_id FROM episodes), 2, 0)::BIGINT AS filler_slices
FROM ${staged_titles} t
