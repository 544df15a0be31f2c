SELECT anime_id,
       (doc ->> 'watching')::BIGINT AS watching,
       (doc ->> 'completed')::BIGINT AS completed,
       (doc ->> 'on_hold')::BIGINT AS on_hold,
       (doc ->> 'dropped')::BIGINT AS dropped,
       (doc ->> 'plan_to_watch')::BIGINT AS plan_to_watch,
       (doc ->> 'total')::BIGINT AS total,
       (doc ->> 'score_1_votes')::BIGINT AS score_1_votes,
       (doc ->> 'score_2_votes')::BIGINT AS score_2_votes,
       (doc ->> 'score_3_votes')::BIGINT AS score_3_votes,
       (doc ->> 'score_4_votes')::BIGINT AS score_4_votes,
       (doc ->> 'score_5_votes')::BIGINT AS score_5_votes,
       (doc ->> 'score_6_votes')::BIGINT AS score_6_votes,
       (doc ->> 'score_7_votes')::BIGINT AS score_7_votes,
       (doc ->> 'score_8_votes')::BIGINT AS score_8_votes,
       (doc ->> 'score_9_votes')::BIGINT AS score_9_votes,
       (doc ->> 'score_10_votes')::BIGINT AS score_10_votes,
       (doc ->> 'score_1_pct')::DOUBLE AS score_1_pct,
       (doc ->> 'score_2_pct')::DOUBLE AS score_2_pct,
       (doc ->> 'score_3_pct')::DOUBLE AS score_3_pct,
       (doc ->> 'score_4_pct')::DOUBLE AS score_4_pct,
       (doc ->> 'score_5_pct')::DOUBLE AS score_5_pct,
       (doc ->> 'score_6_pct')::DOUBLE AS score_6_pct,
       (doc ->> 'score_7_pct')::DOUBLE AS score_7_pct,
       (doc ->> 'score_8_pct')::DOUBLE AS score_8_pct,
       (doc ->> 'score_9_pct')::DOUBLE AS score_9_pct,
       (doc ->> 'score_10_pct')::DOUBLE AS score_10_pct
FROM ${landed_documents}
WHERE entity = 'statistics' AND doc IS NOT NULL
