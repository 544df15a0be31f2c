SELECT entity, anime_id, if(landed_at IS NULL, 'missing', 'expired') AS reason, age_days
FROM (
    SELECT entity, anime_id, landed_at,
           (epoch_us((SELECT max(landed_at) FROM landed_files)) - epoch_us(landed_at))
               // 86400000000 AS age_days
    FROM ${tracked_replies} LEFT JOIN landed_files USING (entity, anime_id)
)
WHERE landed_at IS NULL OR age_days >= 90
