-- Each filter state, title and facet that the title does not pass.
SELECT state_id, anime_id, facet FROM ${selected_facet_values}, raw_descriptions
EXCEPT
SELECT state_id, anime_id, facet
FROM ${selected_facet_values} JOIN ${title_facet_values} USING (facet, value)
