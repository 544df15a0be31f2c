SELECT anime_id, 'airing_start' AS column_name, r.airing_start AS value
FROM raw_descriptions r JOIN ${staged_titles} s USING (anime_id)
WHERE r.airing_start IS NOT NULL AND s.airing_start IS NULL
UNION ALL
SELECT anime_id, 'airing_end', r.airing_end
FROM raw_descriptions r JOIN ${staged_titles} s USING (anime_id)
WHERE r.airing_end IS NOT NULL AND s.airing_end IS NULL
