SELECT facet, value, count(*) AS title_count,
       row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM ${title_facet_values}
GROUP BY facet, value
