"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from showshelf.jobs import housekeeping, incremental
from showshelf.jobs.checks import DataQualityError
from showshelf.jobs.daily import LAYERS, DailyRun, UnfinishedInputError
from showshelf.jobs.dashboard import PageSources, Publication, publish_dashboard
from showshelf.jobs.evolve import load_evolving
from showshelf.jobs.ingest import Ingestor
from showshelf.jobs.recommend import (
    RecommendationStore,
    embed_titles,
    publish_recommendations,
)
from showshelf.jobs.snapshot import (
    Snapshot,
    export_snapshot,
    open_marts_with_fallback,
    read_titles,
    report_drift,
)
from showshelf.jobs.staging import register_views
from showshelf.jobs.synopses import index_synopses, search_synopses
from showshelf.jobs.title_list import build_title_lists
from showshelf.models.genres import train_and_predict_genres
from showshelf.models.scores import train_and_predict_scores
from showshelf.models.topics import build_text_vectors
from showshelf.operators.cell_index import approximate_neighbours
from showshelf.plans.mart_reads import Request
from showshelf.plans.recommendations import (
    get_requested_recommendations,
    similar_titles,
)
from showshelf.plans.staging import Staging
from showshelf.plans.terms import build_feature_texts
from showshelf.queries.registry import QUERIES
from showshelf.runtime import create_small_dataframe
from showshelf.schemas import ENTITIES
from showshelf.session import ROCKSDB_STATE_SETTINGS, build_session
from showshelf.sources.inputs import Inputs
from showshelf.sources.landing import read_document_files
from showshelf.sources.title_csv import read_title_csv
from showshelf.sources.warehouse import Warehouse
from showshelf.streaming import audience, episodes, files, responses

_log = logging.getLogger(__name__)

_STREAMS = ("files", "responses", "health", "episodes", "statistics", "engagement")


def _read_landed_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archived:
        return housekeeping.read_archived_files(Warehouse(spark, args.warehouse))
    if args.documents:
        return read_document_files(spark, args.documents)
    return Inputs(spark, args.inputs).read("landed_files")


def _read_historical_files(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the landed files that predate this warehouse, or return None for a new catalogue."""
    if (
        args.archived
        or args.documents
        or Inputs(spark, args.inputs).has("landed_files")
    ):
        return _read_landed_files(spark, args)
    _log.info(
        "%s has no landed_files; using only what the warehouse has landed", args.inputs
    )
    return None


def _read_all_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Read the historical files plus those the daily job has landed since."""
    return Ingestor(
        warehouse, _read_historical_files(warehouse.spark, args)
    ).zone.files(*ENTITIES)


def title_lists(spark: SparkSession, args: Namespace) -> None:
    """Write one CSV title list per crawl of the popularity listing."""
    pages_df = Inputs(spark, args.inputs).read("listing_pages")
    build_title_lists(Warehouse(spark, args.warehouse), pages_df)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Land new responses, reload the raw tables, rebuild the marts and check every layer."""
    inputs = Inputs(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    # Measure file age from midnight so all attempts on the same day share one retention cutoff.
    midnight = datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    run = DailyRun(
        warehouse,
        (
            read_title_csv(spark, args.title_csv)
            if args.title_csv
            else inputs.read("tracked_titles")
        ),
        (
            responses.chosen_responses(warehouse)
            if args.streamed
            else inputs.read("api_responses")
        ),
        _read_historical_files(spark, args),
        name=args.run,
        strict=args.strict,
        keys_per_title=args.keys_per_title,
        retention_days=args.max_age,
        now=midnight,
    )
    _log.info("if this stops, resume it with --run %s", run.name)
    run.execute(args.layers)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of landed files into the raw descriptions and the episode mart.

    Downstream tables are updated by the next daily run.
    """
    warehouse = Warehouse(spark, args.warehouse)
    batch_df = _read_landed_files(spark, args)
    incremental.merge_descriptions(warehouse, batch_df, args.strict)
    descriptions_df = Staging(warehouse.read).descriptions
    incremental.refresh_episode_mart(warehouse, batch_df, descriptions_df, args.strict)


def evolve(spark: SparkSession, args: Namespace) -> None:
    """Reload the raw tables, evolving their schemas to cover every field in the landed files."""
    warehouse = Warehouse(spark, args.warehouse)
    load_evolving(warehouse, _read_all_files(warehouse, args), args.strict)


def housekeep(spark: SparkSession, args: Namespace) -> None:
    """Write the backlog for the next fetch and compact the per-title files into an archive."""
    warehouse = Warehouse(spark, args.warehouse)
    housekeeping.write_backlog(
        warehouse, warehouse.read("dim_anime"), _read_all_files(warehouse, args)
    )
    if (historical_df := _read_historical_files(spark, args)) is not None:
        housekeeping.compact_landing_zone(warehouse, historical_df)


def _open_stores(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, Snapshot | None]:
    return Warehouse(spark, args.warehouse), args.snapshot and Snapshot(
        spark, args.snapshot
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every title's dashboard page, with cards for any stored recommendations.

    Pages are built from the warehouse marts, falling back to the snapshot if they are missing.
    """
    warehouse, fallback = _open_stores(spark, args)
    _, marts = open_marts_with_fallback(warehouse, fallback)
    has_recommendations = warehouse.table("similar_titles").exists()
    similar_df = (
        warehouse.title_table("similar_titles").read() if has_recommendations else None
    )
    publish_dashboard(warehouse, PageSources.of_marts(marts), similar_df)


def _build_titles_and_vectors(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    warehouse, fallback = _open_stores(spark, args)
    _, marts = open_marts_with_fallback(warehouse, fallback)
    descriptions_df = PageSources.of_marts(marts).descriptions
    if args.vectors:
        return descriptions_df, spark.read.parquet(args.vectors)
    if args.model:
        return descriptions_df, embed_titles(warehouse, descriptions_df, args.model)
    return descriptions_df, build_text_vectors(
        warehouse, build_feature_texts(descriptions_df)
    )


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Store six recommendations per title, from supplied vectors or from the titles' texts.

    The search is exact unless --approximate is given.
    """
    warehouse = Warehouse(spark, args.warehouse)
    inputs = _build_titles_and_vectors(spark, args)
    if args.approximate:
        similar_df = similar_titles(*inputs, search=approximate_neighbours)
    else:
        similar_df = RecommendationStore.build(warehouse, *inputs).similar.read()
    publish_recommendations(warehouse, similar_df)


def update_vectors(spark: SparkSession, args: Namespace) -> None:
    """Apply vector_updates to the exact recommendations, recomputing only affected titles."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs)
    store = RecommendationStore(warehouse)
    updated_store = store.refresh(
        warehouse.read("mart_anime"), inputs.read("vector_updates")
    )
    publish_recommendations(warehouse, updated_store.similar.read())


def similar(spark: SparkSession, args: Namespace) -> None:
    """Compute exact recommendations for the given titles without using stored results."""
    ids_df = create_small_dataframe(spark, zip(args.anime_ids), "anime_id bigint")
    _write_or_show(
        get_requested_recommendations(ids_df, *_build_titles_and_vectors(spark, args)),
        args,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the score and genre models, and store them with their predictions."""
    warehouse = Warehouse(spark, args.warehouse)
    staging = Staging(warehouse.read)
    train_and_predict_scores(warehouse, staging.descriptions, staging.statistics)
    train_and_predict_genres(warehouse, staging.descriptions)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export the three marts to a directory that can be read without the warehouse."""
    export_snapshot(Warehouse(spark, args.warehouse).read, Snapshot(spark, args.folder))


def drift(spark: SparkSession, args: Namespace) -> None:
    """List the titles whose rows differ between a snapshot and the warehouse marts."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        report_drift(Snapshot(spark, args.folder), warehouse, warehouse), args
    )


def titles(spark: SparkSession, args: Namespace) -> None:
    """List warehouse or snapshot titles by audience size, filtered by year and primary genre."""
    request = Request(1, args.first_year, args.last_year, args.genre)
    _write_or_show(
        read_titles(*_open_stores(spark, args), [request]).sort("position"), args
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Search title synopses by keyword, building the index if it is missing."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.reindex or not warehouse.table("synopsis_index").exists():
        index_synopses(warehouse, warehouse.read("mart_anime"))
    query_df = create_small_dataframe(
        spark, [(1, args.text)], "state_id bigint, search_text string"
    )
    _write_or_show(
        search_synopses(warehouse, query_df).drop("state_id").sort("position"), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in an input directory."""
    inputs = Inputs(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    match args.stream:
        case "files" if args.documents:
            job = files.load_arriving_files
            sources = [read_document_files(spark, args.documents, stream=True)]
        case "files":
            job = files.load_arriving_files
            sources = [inputs.stream("landed_files")]
        case "responses":
            job = responses.keep_usable_responses
            sources = [inputs.stream("api_responses"), _read_all_files(warehouse, args)]
        case "health":
            job = responses.monitor_fetches
            sources = [inputs.stream("api_responses")]
        case "episodes":
            job = episodes.summarize_episodes
            sources = [inputs.stream("raw_episodes")]
        case "statistics":
            job = audience.track_latest_statistics
            sources = [inputs.stream("statistics_feed")]
        case _:
            job = audience.track_daily_engagement
            sources = [
                inputs.stream("statistics_feed"),
                Staging(inputs.read).descriptions,
            ]
    job(warehouse, *sources, every=args.every).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's appends and upserts into one version; print the superseded directories."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def page(spark: SparkSession, args: Namespace) -> None:
    """Show the published page of one title."""
    for name, df in (
        Publication(Warehouse(spark, args.warehouse)).page(args.anime_id).items()
    ):
        print(name)
        df.show(args.rows, truncate=60)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the tables of a warehouse or snapshot."""
    if (mart_snapshot := Snapshot(spark, args.warehouse)).exists():
        for name, df in open_marts_with_fallback(None, mart_snapshot)[1].items():
            df.createOrReplaceTempView(name)
    else:
        register_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the input tables; this command's help lists the available queries."""
    _write_or_show(QUERIES[args.name](spark, args.inputs), args)


_ARGUMENTS = {
    "--inputs": dict(required=True, help="folder of the input tables"),
    "--warehouse": dict(required=True, help="folder of everything that the jobs store"),
    "--documents": dict(
        help="folder of ENTITY/anime_ID.json files, instead of landed_files"
    ),
    "--archived": dict(
        action="store_true", help="read housekeep's archive, not landed_files"
    ),
    "--title-csv": dict(
        help="CSV title list or folder of them, instead of tracked_titles"
    ),
    "--streamed": dict(
        action="store_true", help="land what the responses stream has kept"
    ),
    "--run": dict(help="name of the run; that of a stopped run resumes it"),
    "--layers": dict(
        nargs="+", choices=LAYERS, default=list(LAYERS), help="build only these"
    ),
    "--strict": dict(
        action="store_true", help="stop on bad data instead of reporting it"
    ),
    "--keys-per-title": dict(
        action="store_true", help="let child ids repeat across titles"
    ),
    "--max-age": dict(
        type=int, metavar="DAYS", help="treat older landed files as gone"
    ),
    "--vectors": dict(help="Parquet table of anime_id and embedding"),
    "--model": dict(help="folder with a pretrained model.onnx and tokenizer.json"),
    "--approximate": dict(
        action="store_true", help="search an index instead of all pairs"
    ),
    "--snapshot": dict(help="snapshot to read if the warehouse's marts cannot be"),
    "--first-year": dict(type=int),
    "--last-year": dict(type=int),
    "--genre": dict(help="the first genre, exactly"),
    "--reindex": dict(action="store_true", help="index the current synopses first"),
    "--every": dict(help="keep running at an interval such as '1 minute'"),
    "--output": dict(help="new folder for the whole result as Parquet"),
    "--rows": dict(type=int, default=20, help="rows to print"),
    "anime_id": dict(type=int),
    "anime_ids": dict(type=int, nargs="+"),
    "folder": dict(help="the snapshot's folder"),
    "name": dict(choices=QUERIES, metavar="NAME"),
    "statement": dict(
        help="SQL over dim_anime and the raw_, stg_, int_ and mart_ tables"
    ),
    "stream": dict(choices=_STREAMS),
    "table": dict(help="name of a table in the warehouse"),
    "text": dict(help="words to look for"),
}

_LANDING_ARGS = ("--inputs", "--warehouse", "--documents", "--archived")
_STORE_ARGS = ("--warehouse", "--snapshot")
_OUTPUT_ARGS = ("--output", "--rows")
_CHECK_ARGS = ("--strict", "--keys-per-title")

_COMMANDS = {
    title_lists: ("--inputs", "--warehouse"),
    daily: (
        *_LANDING_ARGS,
        "--title-csv",
        "--streamed",
        "--run",
        "--layers",
        "--max-age",
        *_CHECK_ARGS,
    ),
    refresh: (*_LANDING_ARGS, "--strict"),
    evolve: (*_LANDING_ARGS, "--strict"),
    housekeep: _LANDING_ARGS,
    recommend: (*_STORE_ARGS, "--vectors", "--model", "--approximate"),
    update_vectors: ("--inputs", "--warehouse"),
    publish: _STORE_ARGS,
    train: ("--warehouse",),
    snapshot: ("folder", "--warehouse"),
    drift: ("folder", "--warehouse", *_OUTPUT_ARGS),
    stream: ("stream", *_LANDING_ARGS, "--every"),
    compact: ("table", "--warehouse"),
    page: ("anime_id", "--warehouse", "--rows"),
    titles: (*_STORE_ARGS, "--first-year", "--last-year", "--genre", *_OUTPUT_ARGS),
    similar: ("anime_ids", *_STORE_ARGS, "--vectors", "--model", *_OUTPUT_ARGS),
    search: ("text", "--warehouse", "--reindex", *_OUTPUT_ARGS),
    sql: ("statement", "--warehouse", *_OUTPUT_ARGS),
    query: ("name", "--inputs", *_OUTPUT_ARGS),
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser; each subcommand uses its handler's name, and its docstring as help."""
    parser = argparse.ArgumentParser(prog="showshelf", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_docstring_summary(handler),
            description=inspect.getdoc(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_help = (
        f"{name}\n    {_docstring_summary(function)}"
        for name, function in QUERIES.items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 on bad data or missing or unfinished inputs."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("showshelf").setLevel(logging.INFO)
    spark = build_session(
        args.master, ROCKSDB_STATE_SETTINGS if args.command is stream else None
    )
    try:
        args.command(spark, args)
    except (DataQualityError, UnfinishedInputError, FileNotFoundError) as error:
        _log.error("%s", error)
        return 1
    return 0
