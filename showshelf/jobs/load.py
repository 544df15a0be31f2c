"""Load landed documents into the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame

from showshelf.jobs.checks import DataQualityError
from showshelf.plans.landed import (
    malformed_files,
    parse_files,
    to_raw_rows,
    clear_valid_content,
)
from showshelf.runtime import cached
from showshelf.sources.commits import Commit
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def cache_parsed_files(
    files: DataFrame, entity: str, data_type: str | None = None
) -> AbstractContextManager[DataFrame]:
    """Parse an entity's files and cache the result for the duration of a ``with`` block."""
    return cached(clear_valid_content(parse_files(files, entity, data_type)))


def quarantine_malformed(
    warehouse: Warehouse, entity: str, parsed_files: DataFrame, strict: bool
) -> DataFrame:
    """Write malformed files to table ``quarantine/ENTITY`` and return the valid ones.

    With ``strict``, raise ``DataQualityError`` if any file is malformed.
    """
    commit = warehouse.table(f"quarantine/{entity}").replace(
        malformed_files(parsed_files),
        measures={"first_path": "min(path)", "mistyped": "count_if(fault = 'type')"},
    )
    if malformed_count := commit["rows"]:
        message = (
            f"{malformed_count} malformed {entity} files, such as {commit['first_path']};"
            f" {commit['mistyped']} are valid JSON with a value of the wrong type"
        )
        if strict:
            raise DataQualityError(message)
        _log.warning("quarantined %s", message)
    return parsed_files.filter("document IS NOT NULL")


@contextmanager
def screened(
    warehouse: Warehouse,
    entity: str,
    files: DataFrame,
    strict: bool = False,
    data_type: str | None = None,
) -> Iterator[DataFrame]:
    """Parse an entity's files once, quarantine the malformed ones, and yield the valid ones."""
    with cache_parsed_files(files, entity, data_type) as parsed_files:
        yield quarantine_malformed(warehouse, entity, parsed_files, strict)


def load_parsed(
    warehouse: Warehouse,
    entity: str,
    parsed_files: DataFrame,
    strict: bool = False,
    run: str | None = None,
) -> Commit:
    """Replace table ``raw_ENTITY`` with rows from all valid files; on failure it is unchanged."""
    rows = to_raw_rows(
        quarantine_malformed(warehouse, entity, parsed_files, strict), entity
    )
    commit = warehouse.table(f"raw_{entity}").replace(rows, tag=run)
    _log.info("raw_%s: %d rows loaded", entity, commit["rows"])
    return commit


def load_entity(
    warehouse: Warehouse, entity: str, files: DataFrame, strict: bool = False
) -> Commit:
    """Parse an entity's files and load them with ``load_parsed``."""
    with cache_parsed_files(files, entity) as parsed_files:
        return load_parsed(warehouse, entity, parsed_files, strict)
