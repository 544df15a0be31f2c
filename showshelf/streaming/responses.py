"""Streaming jobs that validate and deduplicate API responses and monitor crawl health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showshelf.operators.documents import with_document
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import first_row_per_group
from showshelf.plans.responses import (
    REQUEST_KEY,
    SUCCESS_CONDITION,
    compute_hourly_health,
)
from showshelf.runtime import cached, materialize_as_parquet
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming.runner import (
    start_aggregate_upsert,
    start,
    build_pruning_predicate,
)

# Number of salted join keys over which one title's responses are distributed.
_SALT_BUCKETS = 1024


def keep_usable_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    landed_files: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``chosen_responses``: the usable response with the lowest id for each request.

    Usable means status 200 and a JSON object with non-null ``data``; other bodies with status 200
    go to ``quarantine/responses``. Titles that have already landed are skipped. Each batch is
    compared with the stored ids of its own titles, so bodies are never held in streaming state.
    Those ids are stored sorted by title, which lets scans skip the rest of the history.
    """
    chosen_table = warehouse.table("chosen_responses")
    quarantine_table = warehouse.table("quarantine/responses")
    landed = landed_files.select("entity", "anime_id")
    if every:
        landed = materialize_as_parquet(landed.sort("anime_id"))

    def filter_new_or_lower_id(
        candidates: DataFrame, title_filter: Column
    ) -> DataFrame:
        if not chosen_table.exists():
            return candidates
        existing = chosen_table.read(keys=title_filter).selectExpr(
            *REQUEST_KEY, "response_id AS held_id"
        )
        joined = join_lookup(candidates, existing, REQUEST_KEY)
        return joined.filter("held_id IS NULL OR response_id < held_id").drop("held_id")

    def write_batch(batch: DataFrame, tag: str) -> None:
        title_filter = build_pruning_predicate(batch, "anime_id")
        pending = _exclude_landed(batch, landed.filter(title_filter))
        validated = with_document(pending, "body", "struct<data string>").selectExpr(
            *REQUEST_KEY,
            "response_id",
            "fetched_at",
            "body",
            "document.data IS NOT NULL AS usable",
        )
        with cached(validated):
            invalid = first_row_per_group(
                validated.filter("NOT usable"), ["response_id"], ["fetched_at"]
            )
            quarantine_table.upsert(invalid.drop("usable"), ["response_id"], tag=tag)
            candidates = first_row_per_group(
                validated.filter("usable"), REQUEST_KEY, ["response_id"]
            )
            updates = filter_new_or_lower_id(candidates.drop("usable"), title_filter)
            chosen_table.upsert(
                updates.sortWithinPartitions(*REQUEST_KEY), REQUEST_KEY, tag=tag
            )

    return start(
        warehouse,
        "chosen_responses",
        responses.filter(SUCCESS_CONDITION),
        write_batch,
        every,
    )


def _exclude_landed(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Return responses whose entity and title are not in ``landed``, balanced across tasks.

    Spark does not split skewed partitions of a join whose result is cached, so the bodies are
    joined on a salted key. Only the distinct salted keys, without bodies, are looked up by title.
    """
    join_key = ["entity", "anime_id"]
    salted = responses.withColumn(
        "_salt", F.pmod(F.xxhash64("response_id", "page"), _SALT_BUCKETS)
    )
    landed_keys = join_lookup(
        salted.select(*join_key, "_salt").distinct(), landed, join_key, "left_semi"
    )
    return join_lookup(salted, landed_keys, [*join_key, "_salt"], "left_anti").drop(
        "_salt"
    )


def chosen_responses(warehouse: Warehouse) -> DataFrame:
    """Read the output of ``keep_usable_responses`` as a response log for the daily job to land."""
    return warehouse.read("chosen_responses").selectExpr("*", "200 AS http_status")


def monitor_fetches(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_health``: response counts per UTC hour and entity, split by outcome.

    Redelivered responses are deduplicated, and late ones always count in their event-time hour.
    Streaming state holds the response ids and counts, so a batch never reads earlier output.
    """
    events = responses.select(
        "response_id", "entity", "attempt", "http_status", "fetched_at"
    )
    health = compute_hourly_health(events.dropDuplicates(["response_id"]))
    return start_aggregate_upsert(
        warehouse, "fetch_health", health, ["hour_start", "entity"], every
    )
