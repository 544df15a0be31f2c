"""Queries on stored marts: filter titles by request and diff two versions of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.functions.titles import by_audience
from showshelf.operators.ranking import number_rows

CHANGE_TYPES = ("added", "removed", "changed")


class Request(NamedTuple):
    """Filters on airing year (inclusive) and primary genre; ``None`` disables a filter."""

    request_id: int
    first_year: int | None = None
    last_year: int | None = None
    genre: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for the title mart; a null year fails any year bound."""
        predicate = F.lit(True)
        if self.first_year is not None:
            predicate &= F.col("airing_year") >= self.first_year
        if self.last_year is not None:
            predicate &= F.col("airing_year") <= self.last_year
        if self.genre is not None:
            predicate &= F.col("genre_1") == self.genre
        return predicate


def get_requested_titles(
    marts: Mapping[str, DataFrame], requests: Sequence[Request]
) -> DataFrame:
    """Return each request's titles, ranked by audience, with character and episode row counts.

    All requests share one scan, pruned to the year partitions that at least one request needs.
    """
    matching_request_ids = (
        F.when(request.condition(), request.request_id) for request in requests
    )
    titles = (
        marts["mart_anime"]
        .filter(reduce(or_, (request.condition() for request in requests)))
        .withColumn(
            "request_id", F.explode(F.array_compact(F.array(*matching_request_ids)))
        )
        .select("request_id", "anime_id", "title", "total_users")
    )
    mart_by_count_column = {
        "character_rows": "mart_characters",
        "episode_rows": "mart_episodes",
    }
    for column, mart_name in mart_by_count_column.items():
        counts = marts[mart_name].groupBy("anime_id").agg(F.count("*").alias(column))
        titles = titles.join(counts, "anime_id", "left").fillna({column: 0})
    return number_rows(titles, ["request_id"], by_audience()).select(
        "request_id",
        "anime_id",
        "position",
        "title",
        "total_users",
        *mart_by_count_column,
    )


def find_changed_titles(
    old: DataFrame, new: DataFrame, by_column: bool = False
) -> DataFrame:
    """Return the titles whose rows differ between two table versions, counting duplicate rows.

    The result has ``change_type``, ``rows_added``, ``rows_removed`` and ``changed_columns``.
    ``changed_columns`` is empty unless ``by_column`` is set, which is intended for tables with
    one row per title.
    """
    columns = sorted(set(old.columns) - {"anime_id"})
    row_struct_sql = f"struct({', '.join(columns)}) AS row"
    combined = old.selectExpr("anime_id", row_struct_sql, "true AS is_old").union(
        new.selectExpr("anime_id", row_struct_sql, "false")
    )
    changed_columns_sql = "CAST(array() AS array<string>)"
    if by_column:
        before, after = (
            f"first(if({side} > 0, row, NULL), true)" for side in ("olds", "news")
        )
        diff_exprs = (
            f"if({before}.{name} <=> {after}.{name}, NULL, '{name}')"
            for name in columns
        )
        changed_columns_sql = (
            f"if(count(*) = 2, array_compact(array({', '.join(diff_exprs)})), array())"
        )
    return (
        combined.groupBy("anime_id", "row")
        .agg(F.expr("count_if(is_old) AS olds"), F.expr("count_if(NOT is_old) AS news"))
        .groupBy("anime_id")
        .agg(
            F.expr(
                "CASE WHEN sum(olds) = 0 THEN 'added' WHEN sum(news) = 0 THEN 'removed'"
                " ELSE 'changed' END AS change_type"
            ),
            F.expr("sum(greatest(news - olds, 0)) AS rows_added"),
            F.expr("sum(greatest(olds - news, 0)) AS rows_removed"),
            F.expr(f"{changed_columns_sql} AS changed_columns"),
        )
        .filter("rows_added + rows_removed > 0")
    )
