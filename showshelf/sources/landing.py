"""The landing zone: immutable JSON documents per entity and title."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.operators.joins import union_by_name
from showshelf.runtime import create_small_dataframe
from showshelf.schemas import ENTITIES, INPUT_SCHEMAS
from showshelf.sources.commits import Commit, CommitLog, observe_metrics
from showshelf.sources.folders import Folder

_DOCUMENT_PATH_PATTERN = rf"/(({'|'.join(ENTITIES)})/anime_(-?\d+)\.json)$"


def read_document_files(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read a directory of ``ENTITY/anime_ID.json`` files into the ``landed_files`` schema.

    Zero-byte files have empty content in batch mode; Spark skips them in streaming mode.
    """
    reader = spark.readStream if stream else spark.read
    files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter="anime_*.json")
        .load(str(path))
    )
    documents = _parse_document_paths(
        files, "modificationTime AS landed_at", "string(content) AS content"
    )
    return (
        documents
        if stream
        else documents.union(_find_empty_files(files, Folder(spark, path)))
    )


def _parse_document_paths(files: DataFrame, *columns: str) -> DataFrame:
    """Filter to document paths and extract the relative path, entity and ``anime_id``."""
    return files.filter(f"path RLIKE r'{_DOCUMENT_PATH_PATTERN}'").selectExpr(
        f"regexp_extract(path, r'{_DOCUMENT_PATH_PATTERN}', 1) AS path",
        f"regexp_extract(path, r'{_DOCUMENT_PATH_PATTERN}', 2) AS entity",
        f"try_cast(regexp_extract(path, r'{_DOCUMENT_PATH_PATTERN}', 3) AS bigint) AS anime_id",
        *columns,
    )


def _find_empty_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Find zero-byte files, which Spark lists but skips. The full listing stays in the JVM."""
    spark = files.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    listed_files = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    skipped = _parse_document_paths(listed_files.toDF("path"), "path AS location").join(
        _parse_document_paths(files), "path", "left_anti"
    )
    rows = (
        (*row[:3], folder.modified_millis(row.location))
        for row in skipped.toLocalIterator()
    )
    empty_files = create_small_dataframe(
        spark, rows, "path string, entity string, anime_id bigint, millis bigint"
    )
    return empty_files.selectExpr("* EXCEPT (millis)", "timestamp_millis(millis)", "''")


class LandingZone:
    """Stores new records as JSON Lines under ``root/ENTITY/``, read along with ``existing_files``.

    Many titles share a file to keep the file count low. Episodes are stored as one record per page,
    so record size does not grow with series length. Documents landed before ``valid_from`` are
    treated as expired and their titles are re-ingested; nothing is deleted. Each new batch is
    timestamped with ``now`` (default: the current time) and has a small Parquet index of title ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        existing_files: DataFrame | None = None,
        valid_from: datetime | None = None,
        now: datetime | None = None,
    ):
        self.spark = spark
        self._root = root
        self._valid_from = valid_from
        self._now = now
        if existing_files is None:
            existing_files = create_small_dataframe(
                spark, [], INPUT_SCHEMAS["landed_files"]
            )
        is_expired = F.col("landed_at") < valid_from if valid_from else F.lit(False)
        self._earlier = existing_files.withColumn("expired", is_expired)

    def batches(self, entity: str) -> CommitLog:
        """Return the commit log of an entity's landed batches."""
        return CommitLog(self.spark, f"{self._root}/{entity}")

    def land(self, entity: str, records: DataFrame, tag: str | None = None) -> Commit:
        """Atomically append one JSON record per row. The first column must be ``anime_id``."""

        def write_batch(batch_dir: str) -> dict:
            observed, observation = observe_metrics(records)
            observed.write.json(
                f"{batch_dir}/records", ignoreNullFields=False, encoding="UTF-8"
            )
            written_records = self._records(entity, [batch_dir])
            written_records.select("anime_id").write.parquet(f"{batch_dir}/ids")
            return {
                **observation.get,
                "landed_at": (self._now or datetime.now(UTC)).isoformat(),
            }

        return self.batches(entity).add(write_batch, tag)

    def ids(self, entity: str, without_tag: str | None = None) -> DataFrame:
        """Return ``anime_id`` and ``expired`` for an entity's documents without reading content.

        If ``without_tag`` is given, the batch with that tag is excluded.
        """
        dfs = [
            self._earlier.filter(F.col("entity") == entity).select(
                "anime_id", "expired"
            )
        ]
        batches = [
            batch
            for batch in self.batches(entity).finished()
            if without_tag is None or batch.tag != without_tag
        ]
        for is_expired in {not self._is_valid(batch) for batch in batches}:
            ids = self.ids_of(
                batch for batch in batches if self._is_valid(batch) != is_expired
            )
            dfs.append(ids.withColumn("expired", F.lit(is_expired)))
        return union_by_name(dfs)

    def ids_of(self, batches: Iterable[Commit]) -> DataFrame:
        """Return the ``anime_id`` of each record in the given batches."""
        paths = (f"{batch.folder}/ids" for batch in batches)
        return self.spark.read.schema("anime_id bigint").parquet(*paths)

    def files(self, *entities: str, up_to_tag: str | None = None) -> DataFrame:
        """Read the entities' unexpired documents, optionally as of the run tagged ``up_to_tag``."""
        predicate = F.col("entity").isin(*entities) & ~F.col("expired")
        dfs = [self._earlier.filter(predicate).drop("expired")]
        for entity in entities:
            batches = self.batches(entity).finished()
            if up_to_tag:
                batches = dropwhile(lambda batch: batch.tag != up_to_tag, batches)
            if valid_batches := list(filter(self._is_valid, batches)):
                dfs.append(self.files_of(entity, valid_batches))
        return union_by_name(dfs)

    def files_of(self, entity: str, batches: Iterable[Commit]) -> DataFrame:
        """Read the records of the given batches into the ``landed_files`` schema."""
        return self._records(entity, [batch.folder for batch in batches])

    def _records(self, entity: str, batch_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{batch_dir}/records" for batch_dir in batch_dirs]
        return self.spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS path",
            f"'{entity}' AS entity",
            r"""try_cast(regexp_extract(value, r'^\{"anime_id":(-?\d+)') AS bigint) AS anime_id""",
            "_metadata.file_modification_time AS landed_at",
            "value AS content",
        )

    def _is_valid(self, batch: Commit) -> bool:
        """Return whether the batch is unexpired.

        Expiry applies to the whole batch, so a title never retains only some of its pages.
        """
        landed_at = datetime.fromisoformat(batch["landed_at"])
        return self._valid_from is None or landed_at >= self._valid_from
