SELECT anime_id, score, votes, pct, if(all_votes > 0, votes / all_votes, NULL) AS vote_share
FROM (
    SELECT anime_id, unnest(range(1, 11))::INT AS score, unnest(counts) AS votes,
           unnest(shares) AS pct, list_sum(counts) AS all_votes
    FROM (
        SELECT anime_id, list_value(*COLUMNS('_votes$')) AS counts,
               list_value(*COLUMNS('_pct$')) AS shares
        FROM raw_statistics
    )
)
