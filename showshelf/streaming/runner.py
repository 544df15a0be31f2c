"""Write streams to warehouse tables with exactly-once semantics.

Spark's checkpoint records the input covered by each batch id, and every table write is tagged
with that id. A batch replayed after a restart therefore completes its missing writes without
repeating any. A stream's checkpoint and tables must stay in sync: to reprocess from scratch, use
a new warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showshelf.sources.warehouse import Warehouse

# Maximum number of values in an IN filter that Parquet checks against its page statistics.
_MAX_IN_LIST_VALUES = 200


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch's new or changed rows and its tag.

    The query stops once it has caught up, unless ``trigger_interval`` is set (e.g. ``1 minute``).
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{name}.{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upsert(
    warehouse: Warehouse,
    name: str,
    aggregate: DataFrame,
    key: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed groups of a streaming aggregate into table ``name``.

    Spark commits a batch's state as its rows are consumed, so a replayed batch is fully evaluated
    even if its rows have already been written.
    """
    table = warehouse.table(name)

    def write_batch(changes: DataFrame, tag: str) -> None:
        if table.commits.find(tag):
            changes.write.format("noop").mode("append").save()
        else:
            table.upsert(changes, key, tag=tag)

    return start(warehouse, name, aggregate, write_batch, trigger_interval)


def build_pruning_predicate(batch: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate that covers the batch's values of ``column``.

    Uses an IN list when there are few distinct values, and a min/max range otherwise.
    """
    values = [
        value
        for (value,) in batch.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*batch.agg(F.min(column), F.max(column)).first())
