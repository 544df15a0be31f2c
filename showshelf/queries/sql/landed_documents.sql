-- Landed files with their JSON object, which is null for a malformed file.
SELECT *,
       CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{')
            THEN content::JSON END AS doc
FROM landed_files
