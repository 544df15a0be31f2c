WITH incoming AS ${load_descriptions},
same AS (FROM incoming INTERSECT FROM raw_descriptions)
SELECT *,
       CASE WHEN anime_id IN (SELECT anime_id FROM same) THEN 'unchanged'
            WHEN anime_id IN (SELECT anime_id FROM raw_descriptions) THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM incoming
UNION ALL
SELECT *, 'kept' FROM raw_descriptions ANTI JOIN incoming USING (anime_id)
