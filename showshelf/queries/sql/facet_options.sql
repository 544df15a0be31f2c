WITH failed AS ${failed_facets}, options AS (
    SELECT state_id, facet, value, false AS is_selected
    FROM filter_states s, ${title_facet_values} v
    WHERE NOT EXISTS (
        FROM failed f
        WHERE f.state_id = s.state_id AND f.anime_id = v.anime_id AND f.facet != v.facet
    )
    UNION ALL
    SELECT *, true FROM ${selected_facet_values}
)
SELECT state_id, facet, value, bool_or(is_selected) AS is_selected,
       row_number() OVER (PARTITION BY state_id, facet ORDER BY value) AS position
FROM options
GROUP BY state_id, facet, value
