"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.queries.common import get_staging
from showshelf.sources.inputs import Inputs
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming import audience, responses
from showshelf.streaming.episodes import summarize_episodes


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the API response stream to one usable response per request.

    Keeps the earliest response even if it arrives out of order, and skips already landed titles.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    response_stream = inputs.stream("api_responses")
    landed_files = inputs.read("landed_files")
    responses.keep_usable_responses(
        warehouse, response_stream, landed_files
    ).awaitTermination()
    deduplicated = warehouse.read("chosen_responses")
    return deduplicated.selectExpr(
        "* EXCEPT (body)", "bigint(octet_length(body)) AS body_bytes"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor crawl successes, rate limits, errors and timeouts per hour and entity."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    responses.monitor_fetches(
        warehouse, inputs.stream("api_responses")
    ).awaitTermination()
    return warehouse.read("fetch_health")


def stream_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each title's episode summary from the episode stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summarize_episodes(warehouse, inputs.stream("raw_episodes")).awaitTermination()
    return warehouse.read("episode_summary")


def stream_latest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each title's latest audience statistics; late polls never overwrite newer ones."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    audience.track_latest_statistics(
        warehouse, inputs.stream("statistics_feed")
    ).awaitTermination()
    return warehouse.read("latest_statistics")


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily audience totals per primary genre, updating days affected by late polls."""
    polls = Inputs(spark, data_dir).stream("statistics_feed")
    warehouse = Warehouse.scratch(spark)
    descriptions = get_staging(spark, data_dir).descriptions
    audience.track_daily_engagement(warehouse, polls, descriptions).awaitTermination()
    return warehouse.read("daily_engagement")
