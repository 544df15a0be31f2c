WITH counts (entity, checks) AS (
    SELECT 'descriptions', [
        ('content', 'valid_json', count(*) - count(doc))
    ] FROM ${landed_documents} WHERE entity = 'descriptions'
    UNION ALL
    SELECT 'statistics', [
        ('content', 'valid_json', count(*) - count(doc))
    ] FROM ${landed_documents} WHERE entity = 'statistics'
    UNION ALL
    SELECT 'characters', [
        ('content', 'valid_json', count(*) - count(doc))
    ] FROM ${landed_documents} WHERE entity = 'characters'
    UNION ALL
    SELECT 'episodes', [
        ('content', 'valid_json', count(*) - count(doc))
    ] FROM ${landed_documents} WHERE entity = 'episodes'
    UNION ALL
    SELECT 'descriptions', [
        ('anime_id', 'not_null', count(*) - count(doc ->> 'anime_id')),
        ('title', 'not_null', count(*) - count(doc ->> 'title')),
        ('status', 'not_null', count(*) - count(doc ->> 'status')),
        ('image_url', 'not_null', count(*) - count(doc ->> 'image_url')),
        ('anime_type', 'not_null', count(*) - count(doc ->> 'anime_type')),
        ('anime_id', 'unique', count(doc ->> 'anime_id') - count(DISTINCT doc ->> 'anime_id'))
    ] FROM ${landed_documents} WHERE entity = 'descriptions' AND doc IS NOT NULL
    UNION ALL
    SELECT 'statistics', [
        ('anime_id', 'not_null', count(*) - count(doc ->> 'anime_id')),
        ('watching', 'not_null', count(*) - count(doc ->> 'watching')),
        ('completed', 'not_null', count(*) - count(doc ->> 'completed')),
        ('on_hold', 'not_null', count(*) - count(doc ->> 'on_hold')),
        ('dropped', 'not_null', count(*) - count(doc ->> 'dropped')),
        ('plan_to_watch', 'not_null', count(*) - count(doc ->> 'plan_to_watch')),
        ('total', 'not_null', count(*) - count(doc ->> 'total')),
        ('score_1_votes', 'not_null', count(*) - count(doc ->> 'score_1_votes')),
        ('score_2_votes', 'not_null', count(*) - count(doc ->> 'score_2_votes')),
        ('score_3_votes', 'not_null', count(*) - count(doc ->> 'score_3_votes')),
        ('score_4_votes', 'not_null', count(*) - count(doc ->> 'score_4_votes')),
        ('score_5_votes', 'not_null', count(*) - count(doc ->> 'score_5_votes')),
        ('score_6_votes', 'not_null', count(*) - count(doc ->> 'score_6_votes')),
        ('score_7_votes', 'not_null', count(*) - count(doc ->> 'score_7_votes')),
        ('score_8_votes', 'not_null', count(*) - count(doc ->> 'score_8_votes')),
        ('score_9_votes', 'not_null', count(*) - count(doc ->> 'score_9_votes')),
        ('score_10_votes', 'not_null', count(*) - count(doc ->> 'score_10_votes')),
        ('score_1_pct', 'not_null', count(*) - count(doc ->> 'score_1_pct')),
        ('score_2_pct', 'not_null', count(*) - count(doc ->> 'score_2_pct')),
        ('score_3_pct', 'not_null', count(*) - count(doc ->> 'score_3_pct')),
        ('score_4_pct', 'not_null', count(*) - count(doc ->> 'score_4_pct')),
        ('score_5_pct', 'not_null', count(*) - count(doc ->> 'score_5_pct')),
        ('score_6_pct', 'not_null', count(*) - count(doc ->> 'score_6_pct')),
        ('score_7_pct', 'not_null', count(*) - count(doc ->> 'score_7_pct')),
        ('score_8_pct', 'not_null', count(*) - count(doc ->> 'score_8_pct')),
        ('score_9_pct', 'not_null', count(*) - count(doc ->> 'score_9_pct')),
        ('score_10_pct', 'not_null', count(*) - count(doc ->> 'score_10_pct')),
        ('anime_id', 'unique', count(doc ->> 'anime_id') - count(DISTINCT doc ->> 'anime_id'))
    ] FROM ${landed_documents} WHERE entity = 'statistics' AND doc IS NOT NULL
    UNION ALL
    SELECT 'episodes', [
        ('anime_id', 'not_null', count(*) - count(doc ->> 'anime_id')),
        ('episodes', 'not_null', count(*) - count(doc ->> 'episodes'))
    ] FROM ${landed_documents} WHERE entity = 'episodes' AND doc IS NOT NULL
    UNION ALL
    SELECT 'episodes', [
        ('episodes.episode_id', 'not_null', count(*) - count(episode_id))
    ] FROM ${load_episodes}
)
SELECT entity, c[1] AS column_name, c[2] AS check_name, c[3] AS failing_rows, c[3] = 0 AS passed
FROM (SELECT entity, unnest(checks) AS c FROM counts)
