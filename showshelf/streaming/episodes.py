"""Incrementally update the episode summary as episode rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showshelf.plans.marts import episode_summary
from showshelf.plans.staging import stage
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming.runner import start_aggregate_upsert


def summarize_episodes(
    warehouse: Warehouse, raw_episodes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``episode_summary`` with the batch job's aggregation and one state row per title."""
    summary = episode_summary(stage("episodes", raw_episodes))
    return start_aggregate_upsert(
        warehouse, "episode_summary", summary, ["anime_id"], every
    )
