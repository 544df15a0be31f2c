"""Data quality audits that identify failing rows, which the declared checks only count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import union_by_name
from showshelf.plans.staging import Staging
from showshelf.schemas import (
    AUDIENCE_COUNT_COLUMNS,
    ENTITIES,
    PCT_COLUMNS,
    STATUS_COUNT_COLUMNS,
    VOTE_COLUMNS,
)


def find_statistics_violations(
    statistics: DataFrame, pct_tolerance: float = 1.0
) -> DataFrame:
    """Return one row per title and violated rule, with the ``observed`` value.

    Counts must be non-negative, the total must be at least the sum of the five status counts, and
    the ten rating percentages must sum to 100 within ``pct_tolerance``.
    """

    def build_sum_expr(columns: tuple[str, ...]) -> str:
        return " + ".join(f"coalesce({column}, 0)" for column in columns)

    metrics = statistics.selectExpr(
        "anime_id",
        f"double(least({', '.join(AUDIENCE_COUNT_COLUMNS + VOTE_COLUMNS)})) AS lowest",
        f"double({build_sum_expr(STATUS_COUNT_COLUMNS)} - total) AS excess",
        f"nvl2(coalesce({', '.join(PCT_COLUMNS)}), round({build_sum_expr(PCT_COLUMNS)}, 6), NULL) AS pct",
    )
    rules_expr = f"""stack(3,
        'negative_count', lowest, lowest < 0,
        'total_below_sum', excess, excess > 0,
        'pct_sum', pct, pct NOT BETWEEN {100 - pct_tolerance} AND {100 + pct_tolerance}
    ) AS (rule_name, observed, broken)"""
    return metrics.selectExpr("anime_id", rules_expr).filter("broken").drop("broken")


def find_duplicate_keys(df: DataFrame, table_name: str, child_id_col: str) -> DataFrame:
    """Return child IDs duplicated within a title, with their row and distinct version counts."""
    versions = df.filter(f"{child_id_col} IS NOT NULL").groupBy(*df.columns).count()
    return (
        versions.groupBy("anime_id", F.col(child_id_col).alias("child_id"))
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS versions"))
        .filter("row_count > 1")
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def compute_load_coverage(tracked: DataFrame, staging: Staging) -> DataFrame:
    """Report the data loaded for every ID in any table, flagging orphans with no description.

    A single aggregation over the union of the ID columns replaces four outer joins.
    """
    tables = {
        "tracked": tracked,
        **{entity: staging.raw(entity) for entity in ENTITIES},
    }
    ids_with_source = union_by_name(
        df.selectExpr("anime_id", f"'{name}' AS seen_in") for name, df in tables.items()
    )
    coverage = ids_with_source.groupBy("anime_id").agg(
        F.expr("bool_or(seen_in = 'tracked') AS is_tracked"),
        F.expr("bool_or(seen_in = 'descriptions') AS has_description"),
        F.expr("bool_or(seen_in = 'statistics') AS has_statistics"),
        F.expr("count_if(seen_in = 'episodes') AS episode_rows"),
        F.expr("count_if(seen_in = 'characters') AS character_rows"),
    )
    has_other_data = "has_statistics OR episode_rows > 0 OR character_rows > 0"
    return coverage.selectExpr(
        "*", f"NOT has_description AND ({has_other_data}) AS is_orphan"
    )
