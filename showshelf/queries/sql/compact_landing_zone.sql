SELECT entity, date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month,
       count(*) AS file_count, sum(strlen(content))::BIGINT AS content_bytes,
       count(*) FILTER (doc IS NULL) AS malformed_files,
       timezone('UTC', max(landed_at)) AS newest_landed_at
FROM ${landed_documents}
GROUP BY ALL
