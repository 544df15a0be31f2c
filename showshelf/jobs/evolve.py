"""Reload the raw tables with schema evolution, inferring columns from the landed documents."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Set
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.jobs.load import screened
from showshelf.operators.joins import union_by_name
from showshelf.plans.landed import json_type
from showshelf.runtime import run_concurrently, create_small_dataframe
from showshelf.schemas import ENTITIES, ENTITY_FIELDS, LIST_ENTITIES, quote_identifier
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Map of field name to JSON text for new fields that exceed the column limit.
OVERFLOW_COLUMN = "other_fields"

# Distinguishes a document's top-level fields from the fields of its list entries.
_PARENT_FIELD_PREFIX = "$."

# JSON types accepted by each column type, narrowest first. A string column accepts any type.
_COMPATIBLE_JSON_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"integer"},
    "double": {"integer", "number"},
}

_REPORT_SCHEMA = (
    "table_name string, column_name string, source_field string, data_type string, "
    "change_type string, filled_rows bigint, unreadable_rows bigint, row_count bigint"
)


class EvolvedColumn(NamedTuple):
    """A column of an evolved schema. ``change`` is ``declared``, ``widened`` or ``added``."""

    name: str
    field: str
    data_type: str
    change: str


def evolve_columns(
    declared_types: Mapping[str, str], observed_types: Mapping[str, Set[str]]
) -> list[EvolvedColumn]:
    """Return the declared columns, widened as needed, followed by one column per new field.

    ``observed_types`` maps each field to its JSON types. Declared columns are never dropped or
    narrowed, and staging reads values that do not fit the declared type as null. New column names
    are sanitized and made unique, ignoring case.
    """
    columns = []
    for field, data_type in declared_types.items():
        resolved_type = _narrowest_compatible_type(
            observed_types.get(field, set()), data_type
        )
        change = "declared" if resolved_type == data_type else "widened"
        columns.append(EvolvedColumn(field, field, resolved_type, change))
    for field in sorted(
        observed_types.keys() - declared_types.keys(), key=_field_sort_key
    ):
        name = _unique_column_name(
            field, ["anime_id", OVERFLOW_COLUMN, *(column.name for column in columns)]
        )
        columns.append(
            EvolvedColumn(
                name, field, _narrowest_compatible_type(observed_types[field]), "added"
            )
        )
    return columns


def _field_sort_key(field: str) -> tuple[bool, str]:
    return field.startswith(_PARENT_FIELD_PREFIX), field


def _narrowest_compatible_type(
    json_types: Set[str], min_type: str | None = None
) -> str:
    required = (json_types - {"null"}) | _COMPATIBLE_JSON_TYPES.get(min_type, set())
    if min_type == "string" or not required:
        return "string"
    return next(
        (
            name
            for name, accepted in _COMPATIBLE_JSON_TYPES.items()
            if required <= accepted
        ),
        "string",
    )


def _unique_column_name(field: str, existing_names: Iterable[str]) -> str:
    name = re.sub(r"\W+", "_", field.lower()).strip("_") or "field"
    while name in existing_names:
        name += "_"
    return name


def _extract_field_maps(valid_files: DataFrame, entity: str) -> DataFrame:
    """Return ``anime_id`` and a map of all other ``fields`` for each row of the raw table.

    Rows exploded from a list also include the parent document's top-level fields.
    """
    if entity not in LIST_ENTITIES:
        rows = valid_files.selectExpr("anime_id", "document AS fields")
    else:
        parent_fields_sql = (
            f"map_filter(document, (key, _) -> key NOT IN ('anime_id', '{entity}'))"
        )
        unshadowed_fields_sql = (
            "map_filter(beside, (key, _) -> NOT map_contains_key(entry, key))"
        )
        rows = valid_files.selectExpr(
            "anime_id",
            f"transform_keys({parent_fields_sql}, (key, _) -> '{_PARENT_FIELD_PREFIX}' || key) AS beside",
            f"try_cast(document['{entity}'] AS array<map<string, variant>>) AS entries",
        ).selectExpr("anime_id", "beside", "explode(entries) AS entry")
        rows = rows.selectExpr(
            "anime_id", f"map_concat(entry, {unshadowed_fields_sql}) AS fields"
        )
    return rows.withColumn(
        "fields", F.map_filter("fields", lambda key, _: key != "anime_id")
    )


def _infer_field_types(
    rows: DataFrame, declared_fields: Iterable[str], limit: int
) -> dict[str, set[str]]:
    """Infer the JSON types of the declared fields and the ``limit`` most frequent new fields."""
    field_stats = (
        rows.select(F.explode("fields").alias("field", "value"))
        .groupBy("field")
        .agg(
            F.collect_set(json_type("value")).alias("types"), F.count("*").alias("rows")
        )
        .withColumn("is_new", ~F.col("field").isin(*declared_fields))
    )
    top_fields = field_stats.orderBy("is_new", F.desc("rows"), "field").take(
        len([*declared_fields]) + limit
    )
    declared_count = sum(not row.is_new for row in top_fields)
    return {row.field: set(row.types) for row in top_fields[: declared_count + limit]}


def _build_overflow_column(columns: Iterable[EvolvedColumn]) -> Column:
    mapped_fields = [column.field for column in columns]
    overflow_fields = F.map_filter("fields", lambda key, _: ~key.isin(mapped_fields))
    return F.transform_values(overflow_fields, lambda _, value: F.to_json(value)).alias(
        OVERFLOW_COLUMN
    )


def load_evolving(
    warehouse: Warehouse, files: DataFrame, strict: bool = False, new_columns: int = 200
) -> DataFrame:
    """Replace the four raw tables, evolving their schemas to include every document field.

    An entity's ``new_columns`` most frequent new fields become columns. Any others, such as those
    produced by dynamic keys, go into the ``other_fields`` map. Fields with mixed or nested types
    are stored as JSON text.

    Returns table ``raw_columns``: each column's type, its drift from the declared schema, its
    non-null count, and the number of values that cannot be cast to the declared type. Those values
    are listed in table ``unreadable_values``.
    """

    def reload_entity(entity: str) -> list[tuple]:
        declared_types = ENTITY_FIELDS[entity]
        with screened(
            warehouse, entity, files, strict, "map<string, variant>"
        ) as valid_files:
            rows = _extract_field_maps(valid_files, entity)
            observed_types = _infer_field_types(rows, declared_types, new_columns + 1)
            if (
                has_overflow := len(observed_types.keys() - declared_types.keys())
                > new_columns
            ):
                observed_types.popitem()
            columns = evolve_columns(declared_types, observed_types)
            typed_columns = [
                F.col("fields")[field].cast(data_type).alias(name)
                for name, field, data_type, _ in columns
            ]
            counts_sql = ", ".join(
                f"array(count({quote_identifier(name)}), count_if({_is_uncastable_sql(name, declared_types)}))"
                for name, *_ in columns
            )
            commit = warehouse.table(f"raw_{entity}").replace(
                rows.select(
                    "anime_id",
                    *typed_columns,
                    *[_build_overflow_column(columns)] * has_overflow,
                ),
                measures={"counts": f"array({counts_sql})"},
            )
        drift = [
            f"{column.name} {column.change}"
            for column in columns
            if column.change != "declared"
        ]
        _log.info(
            "raw_%s: %d rows loaded; drift: %s", entity, commit["rows"], drift or "none"
        )
        return [
            (f"raw_{entity}", *column, *counts, commit["rows"])
            for column, counts in zip(columns, commit["counts"])
        ]

    reports = run_concurrently(warehouse.spark, ENTITIES, reload_entity).values()
    uncastable_values = (
        _find_uncastable_values(warehouse, entity) for entity in ENTITIES
    )
    warehouse.table("unreadable_values").replace(union_by_name(uncastable_values))
    report = create_small_dataframe(
        warehouse.spark, [row for rows in reports for row in rows], _REPORT_SCHEMA
    )
    table = warehouse.table("raw_columns")
    return table.rows_of(table.replace(report.coalesce(1)))


def _is_uncastable_sql(name: str, declared_types: Mapping[str, str]) -> str:
    """Return a SQL predicate for non-null values that cannot be cast to the declared type."""
    if name not in declared_types:
        return "false"
    return f"{name} IS NOT NULL AND try_cast({name} AS {declared_types[name]}) IS NULL"


def _find_uncastable_values(warehouse: Warehouse, entity: str) -> DataFrame:
    declared_types = ENTITY_FIELDS[entity]
    stack_args = ", ".join(
        f"'{name}', if({_is_uncastable_sql(name, declared_types)}, string({name}), NULL)"
        for name in declared_types
    )
    unpivoted = warehouse.read(f"raw_{entity}").selectExpr(
        f"'raw_{entity}' AS table_name",
        "anime_id",
        f"stack({len(declared_types)}, {stack_args}) AS (column_name, value)",
    )
    return unpivoted.filter("value IS NOT NULL")
