WITH judged AS (
    SELECT anime_id, doc -> 'data' AS d,
           [[e FOR e IN json_extract(doc, '$.data.scores[*]') IF (e ->> 'score')::BIGINT = n][-1]
            FOR n IN range(1, 11)] AS tier,
           CASE WHEN landed THEN 'skipped'
                WHEN json_type(doc, '$.data') = 'OBJECT'
                     AND coalesce(json_type(doc, '$.data.scores'), 'ARRAY') = 'ARRAY'
                     AND len([e FOR e IN json_extract(doc, '$.data.scores[*]')
                              IF NOT list_has_all(json_keys(e), ['score', 'votes', 'percentage'])
                             ]) = 0
                    THEN 'uploaded'
                ELSE 'failed' END AS outcome
    FROM ${tracked_replies}
    WHERE entity = 'statistics'
)
SELECT anime_id, outcome,
       (d ->> 'watching')::BIGINT AS watching,
       (d ->> 'completed')::BIGINT AS completed,
       (d ->> 'on_hold')::BIGINT AS on_hold,
       (d ->> 'dropped')::BIGINT AS dropped,
       (d ->> 'plan_to_watch')::BIGINT AS plan_to_watch,
       (d ->> 'total')::BIGINT AS total,
       (tier[1] ->> 'votes')::BIGINT AS score_1_votes,
       (tier[2] ->> 'votes')::BIGINT AS score_2_votes,
       (tier[3] ->> 'votes')::BIGINT AS score_3_votes,
       (tier[4] ->> 'votes')::BIGINT AS score_4_votes,
       (tier[5] ->> 'votes')::BIGINT AS score_5_votes,
       (tier[6] ->> 'votes')::BIGINT AS score_6_votes,
       (tier[7] ->> 'votes')::BIGINT AS score_7_votes,
       (tier[8] ->> 'votes')::BIGINT AS score_8_votes,
       (tier[9] ->> 'votes')::BIGINT AS score_9_votes,
       (tier[10] ->> 'votes')::BIGINT AS score_10_votes,
       (tier[1] ->> 'percentage')::DOUBLE AS score_1_pct,
       (tier[2] ->> 'percentage')::DOUBLE AS score_2_pct,
       (tier[3] ->> 'percentage')::DOUBLE AS score_3_pct,
       (tier[4] ->> 'percentage')::DOUBLE AS score_4_pct,
       (tier[5] ->> 'percentage')::DOUBLE AS score_5_pct,
       (tier[6] ->> 'percentage')::DOUBLE AS score_6_pct,
       (tier[7] ->> 'percentage')::DOUBLE AS score_7_pct,
       (tier[8] ->> 'percentage')::DOUBLE AS score_8_pct,
       (tier[9] ->> 'percentage')::DOUBLE AS score_9_pct,
       (tier[10] ->> 'percentage')::DOUBLE AS score_10_pct
FROM judged
WHERE outcome = 'uploaded'
UNION ALL BY NAME
SELECT anime_id, outcome FROM judged WHERE outcome != 'uploaded'
