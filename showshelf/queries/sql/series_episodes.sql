-- The episodes of the titles that have episode charts.
FROM raw_episodes
WHERE anime_id IN (SELECT anime_id FROM raw_descriptions WHERE anime_type IN ('TV', 'ONA'))
