"""Builders for small input tables. All titles, names and payloads in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showshelf.plans.staging import Staging
from showshelf.schemas import INPUT_SCHEMAS

Record = dict[str, Any]

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)


def build_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return pa.Table.from_pylist(list(records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Record] = ()) -> DataFrame:
    """Return the result of ``build_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(build_arrow_table(name, records))


def build_staging(spark: SparkSession, **entities: list[Record]) -> Staging:
    """Build a staging layer over the given raw rows of each entity."""
    return Staging(
        lambda name: table(spark, name, entities.get(name.removeprefix("raw_"), []))
    )


def write_input_tables(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_json_text(document: Any) -> str | None:
    """Serialize a document to JSON, returning strings and ``None`` unchanged."""
    if document is None or isinstance(document, str):
        return document
    return json.dumps(document, ensure_ascii=False)


def make_landed_file(
    entity: str, anime_id: int, document: Any, landed_at: datetime = NOON
) -> Record:
    """Build a ``landed_files`` row."""
    return {
        "path": f"{entity}/anime_{anime_id}.json",
        "entity": entity,
        "anime_id": anime_id,
        "landed_at": landed_at,
        "content": to_json_text(document),
    }


def make_api_response(
    response_id: int, entity: str, anime_id: int, body: Any, **fields: Any
) -> Record:
    """Build an ``api_responses`` row, by default a successful first attempt for page 1."""
    return {
        "response_id": response_id,
        "anime_id": anime_id,
        "entity": entity,
        "page": 1,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": NOON,
        "body": to_json_text(body),
        **fields,
    }


def make_description_payload(**fields: Any) -> Record:
    """Build a descriptions payload with the required keys."""
    return {
        "data": {"images": {"jpg": {"large_image_url": None}}, "aired": {}, **fields}
    }


def make_character_entry(
    character_id: int | None, name: str | None = None, role: str = "Main"
) -> Record:
    """Build one entry of a characters payload."""
    images = {"jpg": {"image_url": None}}
    return {
        "role": role,
        "character": {"id": character_id, "name": name, "images": images},
    }
