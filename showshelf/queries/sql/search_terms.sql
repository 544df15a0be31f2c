SELECT state_id,
       lower(regexp_replace(search_text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS term
FROM filter_states
WHERE term != ''
