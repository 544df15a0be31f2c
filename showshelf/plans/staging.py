"""Staging layer: cast and rename raw columns to the schema used by all downstream steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from showshelf.functions.times import parse_timestamp
from showshelf.schemas import ENTITY_FIELDS

COLUMN_RENAMES = {
    "airing": "is_airing",
    "popularity": "popularity_rank",
    "filler": "is_filler",
}
_AIRING_TIME_COLUMNS = ("airing_start", "airing_end")


def stage(entity: str, raw: DataFrame) -> DataFrame:
    """Cast and rename the columns of an entity's raw table, keeping every row.

    Invalid airing times become null, as do values in a widened column that cannot be cast to its
    declared type.
    """
    staged = raw.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {COLUMN_RENAMES.get(name, name)}"
            for name, data_type in {
                "anime_id": "bigint",
                **ENTITY_FIELDS[entity],
            }.items()
        )
    )
    if entity == "descriptions":
        return staged.withColumns(
            {name: parse_timestamp(name) for name in _AIRING_TIME_COLUMNS}
        )
    return staged


def invalid_airing_times(raw_descriptions: DataFrame) -> DataFrame:
    """Return ``anime_id``, ``column_name`` and ``value`` for each unparseable airing time."""
    times = raw_descriptions.unpivot(
        "anime_id", _AIRING_TIME_COLUMNS, "column_name", "value"
    )
    return times.filter("value IS NOT NULL").filter(parse_timestamp("value").isNull())


class Staging:
    """Staged views of the four raw tables.

    Wraps a function that reads a raw table by name. No data is copied.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    def raw(self, entity: str) -> DataFrame:
        """Read the raw table for an entity."""
        return self._read(f"raw_{entity}")

    def view(self, entity: str) -> DataFrame:
        """Return the staged view for an entity."""
        return stage(entity, self.raw(entity))

    @cached_property
    def descriptions(self) -> DataFrame:
        """One row per title."""
        return self.view("descriptions")

    @cached_property
    def statistics(self) -> DataFrame:
        """One row per title with its audience and ratings."""
        return self.view("statistics")

    @cached_property
    def characters(self) -> DataFrame:
        """One row per title and main character. May contain duplicates."""
        return self.view("characters")

    @cached_property
    def episodes(self) -> DataFrame:
        """One row per fetched episode. May contain duplicates."""
        return self.view("episodes")
