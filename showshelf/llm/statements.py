"""Reference DuckDB SQL over a ``documents`` view, used by tests to verify query results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = rf"SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^ \x09-\x0D]+') AS words FROM documents"

# The ``language_model_scores`` columns derived from word counts. A space is the end token.
# DuckDB has no ``crc32``, so the caller must register it.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, unnest(words || [' ']) AS token
    FROM ({_WORDS_SQL})
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS uses FROM tokens GROUP BY token
), totals AS (
    SELECT sum(uses)::BIGINT AS train_tokens, count(*) FILTER (uses > 0) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (uses > 0) AS n_known, train_tokens,
       sum(log10((uses + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

# Expected result of ``near_duplicates``, computed from all document pairs that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM ({_WORDS_SQL})
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b
), links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
