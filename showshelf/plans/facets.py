"""Faceted search with multi-select filters on genre, theme, studio and media type.

A title matches a facet if nothing is selected for it or the title has one of the selected values.
It matches a filter state if it matches all four facets. Values are compared by exact equality.

A title's values (``has``) and a state's selections (``wants``) are both structs with one array of
distinct values per facet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.functions.titles import (
    by_popularity,
    leading_genres,
    leading_themes,
    split_studios,
)
from showshelf.operators.joins import join_lookup, union_by_name
from showshelf.operators.ranking import number_rows

# Maps each facet to its filter state column, ordered from most to least selective.
FACETS = {
    "studio": "studios",
    "theme": "themes",
    "genre": "genres",
    "type": "anime_types",
}

# A state with no selections matches every title, so its join key is salted to avoid skew.
_SALT_BUCKETS = 64


def _get_title_facets(descriptions: DataFrame) -> DataFrame:
    facet_values = {
        "studio": split_studios(),
        "theme": leading_themes(),
        "genre": leading_genres(),
        "type": F.expr("nvl2(anime_type, array(anime_type), array())"),
    }
    facet_struct = F.struct(
        *(F.array_distinct(facet_values[facet]).alias(facet) for facet in FACETS)
    )
    return descriptions.select("anime_id", "popularity_rank", facet_struct.alias("has"))


def _get_facet_selections(filter_states: DataFrame) -> DataFrame:
    selection_cols = (
        F.expr(f"array_distinct(array_compact(coalesce({column}, array()))) AS {facet}")
        for facet, column in FACETS.items()
    )
    return filter_states.select("state_id", F.struct(*selection_cols).alias("wants"))


def _to_facet_map(struct_col: str) -> Column:
    """Convert the ``has`` or ``wants`` struct to a map from facet to values."""
    return F.expr(
        "map(" + ", ".join(f"'{facet}', {struct_col}.{facet}" for facet in FACETS) + ")"
    )


def _explode_facets(rows: DataFrame, struct_col: str, *keep: str) -> DataFrame:
    """Explode the ``has`` or ``wants`` struct into one row per ``facet`` and ``value``."""
    facet_arrays = rows.select(
        *keep, F.explode(_to_facet_map(struct_col)).alias("facet", "values")
    )
    return facet_arrays.select(*keep, "facet", F.explode("values").alias("value"))


def _anchor(struct_col: str, facet: str) -> Column:
    return F.expr(f"struct('{facet}' AS anchor, {struct_col}.{facet} AS values)")


def _join_matching_titles(titles: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each row of ``selections`` to its matching titles, returning each pair once.

    The equi-join uses the values of the *anchor*, the most selective facet with a selection, so
    only titles matching that facet become candidates. Pairs that share several anchor values are
    deduplicated by keeping the match on the lowest value.
    """
    salt = F.pmod(F.hash(*titles.columns), _SALT_BUCKETS).cast("string")
    title_salt, all_salts = (
        F.struct(F.lit("any").alias("anchor"), salts.alias("values"))
        for salts in (
            F.array(salt),
            F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)).cast("array<string>"),
        )
    )
    title_anchors = F.array(*(_anchor("has", facet) for facet in FACETS), title_salt)
    keyed_titles = titles.withColumn("offered", F.explode(title_anchors)).selectExpr(
        "*", "offered.anchor", "explode(offered.values) AS met_on"
    )
    selection_anchors = (
        F.when(F.size(f"wants.{facet}") > 0, _anchor("wants", facet))
        for facet in FACETS
    )
    keyed_selections = selections.withColumn(
        "asked", F.coalesce(*selection_anchors, all_salts)
    ).selectExpr("*", "asked.anchor", "explode(asked.values) AS met_on")
    joined = join_lookup(keyed_titles, keyed_selections, ["anchor", "met_on"], "inner")
    for facet in FACETS:
        joined = joined.filter(
            f"size(wants.{facet}) = 0 OR arrays_overlap(has.{facet}, wants.{facet})"
        )
    min_shared_value = "array_min(array_intersect(offered.values, asked.values))"
    return joined.filter(f"size(offered.values) = 1 OR met_on = {min_shared_value}")


def count_facet_values(descriptions: DataFrame) -> DataFrame:
    """Count titles per facet value and number each facet's values in code point order."""
    facet_values = _explode_facets(_get_title_facets(descriptions), "has")
    value_counts = facet_values.groupBy("facet", "value").agg(
        F.expr("count(*) AS title_count")
    )
    return number_rows(value_counts, ["facet"], ["value"])


def filter_titles(descriptions: DataFrame, filter_states: DataFrame) -> DataFrame:
    """Return the titles that match each filter state, numbered by popularity."""
    matches = _join_matching_titles(
        _get_title_facets(descriptions), _get_facet_selections(filter_states)
    )
    matched_titles = matches.select("state_id", "anime_id", "popularity_rank")
    return number_rows(matched_titles, ["state_id"], by_popularity()).drop(
        "popularity_rank"
    )


def compute_facet_options(
    descriptions: DataFrame, filter_states: DataFrame
) -> DataFrame:
    """Return the options for each filter state and facet.

    A facet's options are its selected values plus those available under the other three filters.
    Title facet combinations and selections are deduplicated before matching. If the other three
    facets have no selections, matching is skipped and all of the facet's distinct values are used.
    """
    selections = _get_facet_selections(filter_states)
    other_facet_cols = (
        F.expr(f"if(facet = '{facet}', array(), wants.{facet}) AS {facet}")
        for facet in FACETS
    )
    state_facets = selections.withColumn("facet", F.explode(F.lit(list(FACETS))))
    relaxed_filters = state_facets.withColumn("wants", F.struct(*other_facet_cols))
    facet_combinations = _get_title_facets(descriptions).select("has").distinct()
    distinct_filters = relaxed_filters.select("facet", "wants").distinct()
    has_selection = F.expr(" OR ".join(f"size(wants.{facet}) > 0" for facet in FACETS))
    filtered_values = _join_matching_titles(
        facet_combinations, distinct_filters.filter(has_selection)
    ).select(
        "facet", "wants", F.explode(_to_facet_map("has")[F.col("facet")]).alias("value")
    )
    all_values = _explode_facets(facet_combinations, "has").distinct()
    state_value_dfs = (
        join_lookup(
            filtered_values.distinct(), relaxed_filters, ["facet", "wants"], "inner"
        ),
        join_lookup(
            all_values, relaxed_filters.filter(~has_selection), ["facet"], "inner"
        ),
    )
    available_values = union_by_name(state_value_dfs).select(
        "state_id", "facet", "value"
    )
    options = (
        available_values.withColumn("is_selected", F.lit(False))
        .union(
            _explode_facets(selections, "wants", "state_id").withColumn(
                "is_selected", F.lit(True)
            )
        )
        .groupBy("state_id", "facet", "value")
        .agg(F.bool_or("is_selected").alias("is_selected"))
    )
    return number_rows(options, ["state_id", "facet"], ["value"])
