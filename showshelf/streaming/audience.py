"""Streaming jobs for audience polls. Late polls are never dropped, and duplicates count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showshelf.plans.polls import (
    closing_polls,
    update_genre_totals,
    compute_genre_contributions,
    get_latest_polls,
    with_first_genre,
)
from showshelf.runtime import materialize
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming.runner import (
    start_aggregate_upsert,
    start,
    build_pruning_predicate,
)


def track_latest_statistics(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_statistics``: each title's latest poll, first poll time and peak viewers.

    Min and max are unaffected by duplicates and arrival order, so one state row per title suffices.
    """
    return start_aggregate_upsert(
        warehouse, "latest_statistics", get_latest_polls(polls), ["anime_id"], every
    )


def track_daily_engagement(
    warehouse: Warehouse,
    polls: DataFrame,
    descriptions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_engagement``: titles' closing polls summed by UTC day and first genre.

    Streaming state tracks the poll ids and each title's closing poll per day, and emits the ones
    that change. The ``closing_polls`` table records their previous contributions to the totals,
    so a batch reads only its own days and titles, regardless of the size of the history.
    """
    totals_table = warehouse.table("daily_engagement")
    closing_table = warehouse.table("closing_polls")
    key = ["poll_date", "anime_id"]

    def write_batch(batch: DataFrame, tag: str) -> None:
        changes = materialize(batch)
        date_filter, title_filter = (
            build_pruning_predicate(changes, column) for column in key
        )
        new_polls = with_first_genre(changes, descriptions.filter(title_filter))
        old_polls = new_polls.limit(0)
        old_totals = compute_genre_contributions(new_polls).limit(0)
        if closing_table.exists():
            old_polls = closing_table.read(keys=date_filter & title_filter).join(
                changes, key, "left_semi"
            )
            old_totals = totals_table.read(keys=date_filter)
        # Write the totals first, so a replay that must write them still sees the old closing polls.
        totals_table.upsert(
            update_genre_totals(old_totals, old_polls, new_polls),
            ["poll_date"],
            tag=tag,
        )
        closing_table.upsert(new_polls.sortWithinPartitions(*key), key, tag=tag)

    poll_counts = polls.select("anime_id", "poll_id", "polled_at", "watching", "total")
    closing_updates = closing_polls(poll_counts.dropDuplicates(["poll_id"]))
    return start(warehouse, "daily_engagement", closing_updates, write_batch, every)
