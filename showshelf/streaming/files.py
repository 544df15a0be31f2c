"""Incrementally load landed files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showshelf.operators.joins import union_by_name
from showshelf.plans.landed import (
    select_entity,
    parse_mixed_files,
    to_raw_rows,
    with_parse_error,
)
from showshelf.runtime import cached, run_concurrently
from showshelf.schemas import ENTITIES
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming.runner import start


def load_arriving_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each file once: to ``arrived_files``, and to ``raw_ENTITY`` or ``quarantine/files``.

    This takes the place of the daily job's full reload and gives the same tables, so the two must
    not write to the same warehouse.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        parsed = parse_mixed_files(batch)
        with cached(
            parsed.withColumn("content", F.expr("if(is_sound, NULL, content)"))
        ) as files_df:
            rows_by_table = {
                "arrived_files": files_df.select(
                    "path", "entity", "anime_id", "landed_at", "is_sound"
                ),
                "quarantine/files": with_parse_error(
                    files_df.filter("NOT is_sound").select(batch.columns)
                ),
                **{
                    f"raw_{entity}": to_raw_rows(
                        select_entity(files_df, entity), entity
                    )
                    for entity in ENTITIES
                },
            }
            run_concurrently(
                warehouse.spark,
                rows_by_table,
                lambda name: warehouse.table(name).append(rows_by_table[name], tag=tag),
            )

    return start(warehouse, "arrived_files", files, write_batch, every)


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each ingested file's outcome (loaded or quarantined) and raw row count."""
    raw_keys = union_by_name(
        warehouse.read(f"raw_{entity}").select(
            F.lit(entity).alias("entity"), "anime_id"
        )
        for entity in ENTITIES
    )
    return (
        warehouse.read("arrived_files")
        .join(raw_keys.groupBy(raw_keys.columns).count(), raw_keys.columns, "left")
        .selectExpr(
            "path",
            "entity",
            "anime_id",
            "if(is_sound, 'loaded', 'quarantined') AS outcome",
            "coalesce(count, 0) AS rows_loaded",
        )
    )
