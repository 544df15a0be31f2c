WITH documents AS (
    SELECT anime_id, regexp_extract_all(lower(synopsis), '[\pL\pN]+') AS terms
    FROM raw_descriptions
    WHERE len(terms) > 0
), postings AS (
    SELECT anime_id, length, term, count(*) AS uses, count(*) OVER (PARTITION BY term) AS titles
    FROM (SELECT anime_id, len(terms) AS length, unnest(terms) AS term FROM documents)
    GROUP BY anime_id, length, term
), wanted AS (
    SELECT DISTINCT state_id, unnest(regexp_extract_all(lower(search_text), '[\pL\pN]+')) AS term
    FROM filter_states
), hits AS (
    SELECT state_id, anime_id, count(*) AS matched_terms,
           round(sum(ln(1 + (total - titles + 0.5) / (titles + 0.5))
                     * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * length / mean_length))), 6)
               AS relevance
    FROM wanted JOIN postings USING (term),
         (SELECT count(*) AS total, avg(len(terms)) AS mean_length FROM documents)
    GROUP BY state_id, anime_id
)
SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY relevance DESC, anime_id) AS position
FROM hits
