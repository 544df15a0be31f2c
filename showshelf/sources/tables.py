"""Parquet tables with atomic writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showshelf.operators.joins import join_lookup, union_by_name
from showshelf.sources.commits import Commit, CommitLog, observe_metrics

# Maximum number of commits merged on read.
MAX_PARTS = 16


class Table:
    """A merge-on-read table: the last ``replace`` plus all later appends and upserts.

    These commits are the table's *parts*, and each manifest lists the older parts it depends on.
    Every write accepts the options ``tag`` (see ``CommitLog.add``), ``partition_by`` and
    ``measures``: SQL aggregates over the written rows, recorded in the returned commit alongside
    the ``rows`` count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.commits.find() is not None

    def read(self, tag: str | None = None, keys: Column | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the commit with ``tag``.

        Later writes do not change the result. ``keys`` is a predicate on the upsert key columns
        and is pushed down to every scan.
        """
        return self._combined(self._parts(tag), F.lit(True) if keys is None else keys)

    def rows_of(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        schema = StructType.fromJson(commit["schema"])
        df = self.spark.read.schema(schema).parquet(f"{commit.folder}/rows")
        return df.select(*schema.names) if commit["partition_by"] else df

    def keys_of(self, commit: Commit) -> DataFrame:
        """Read the keys replaced by an upsert commit."""
        written_keys = self.rows_of(commit).select(*commit["key"])
        if commit["lists_keys"]:
            return self.spark.read.schema(written_keys.schema).parquet(
                f"{commit.folder}/keys"
            )
        return written_keys

    def replace(self, rows: DataFrame, **options) -> Commit:
        """Overwrite the table with ``rows``."""
        return self._write(rows, [], **options)

    def append(self, rows: DataFrame, **options) -> Commit:
        """Append ``rows`` to the table."""
        return self._write(rows, self._parts_with_room(), **options)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        **options,
    ) -> Commit:
        """Replace all existing rows that match ``rows`` on ``key``, writing only the new rows.

        ``cleared`` lists the keys whose existing rows are deleted, by default those in ``rows``.
        """
        parts = self._parts_with_room()
        if _get_upsert_key(parts) not in ([], list(key)):
            raise ValueError(
                f"{self.commits.path} has upserts on another key than {key}"
            )
        return self._write(rows, parts, key=key, cleared=cleared, **options)

    def compact(self) -> Commit:
        """Rewrite the table as a single part of evenly sized files."""
        return self._fold(self._parts(), [])

    def superseded(self) -> list[str]:
        """List the folders that the table no longer needs, for a retention job to expire.

        For the last tagged commit only the data is listed: its manifest is used to detect replays.
        """
        part_names = [part.name for part in self._parts()]
        last_tagged = next(
            (commit.name for commit in self.commits.finished() if commit.tag), None
        )
        return [
            f"{self.commits.path}/{name}" + ("/rows" if name == last_tagged else "")
            for name in sorted(self.commits.attempts())
            if name < part_names[0] and name not in part_names
        ]

    def _parts(self, tag: str | None = None) -> list[Commit]:
        """Return the commits that make up the snapshot, newest first."""
        latest = self.commits.latest(tag)
        parts = [latest, *map(self.commits.named, latest["beneath"])]
        if None in parts:
            raise FileNotFoundError(f"{latest.folder} needs all of {latest['beneath']}")
        return parts

    def _parts_with_room(self) -> list[Commit]:
        """Return the parts, first compacting the newer ones if ``MAX_PARTS`` is reached.

        Compaction is size-tiered: an older part is included only once the newer ones reach a
        comparable size, so a stream of small batches does not repeatedly rewrite a large table.
        """
        parts = self._parts() if self.exists() else []
        if len(parts) < MAX_PARTS:
            return parts
        sizes = [part["rows"] for part in parts]
        count = MAX_PARTS // 2
        while count < len(parts) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return [self._fold(parts[:count], parts[count:]), *parts[count:]]

    def _fold(self, parts: list[Commit], beneath: list[Commit]) -> Commit:
        """Compact ``parts`` into a single equivalent part."""
        partition_cols = parts[0]["partition_by"]
        df = self._combined(parts, F.lit(True)).hint("rebalance", *partition_cols)
        if sort_cols := _get_upsert_key(parts):
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        key = _get_upsert_key(parts) if beneath else []
        replaced_keys = self._replaced(parts, key) if key else None
        return self._write(
            df, beneath, partition_by=partition_cols, key=key, cleared=replaced_keys
        )

    def _replaced(self, parts: list[Commit], key: list[str]) -> DataFrame:
        """Return each key replaced by an upsert in ``parts``, with the age of its latest upsert."""
        key_dfs = (
            self.keys_of(part).withColumn("_age", F.lit(age))
            for age, part in enumerate(parts)
            if part["key"]
        )
        return union_by_name(key_dfs).groupBy(*key).agg(F.expr("min(_age) AS _newest"))

    def _combined(self, parts: list[Commit], predicate: Column) -> DataFrame:
        """Merge the rows of ``parts`` that match ``predicate``, dropping superseded rows."""
        if not (key := _get_upsert_key(parts[:-1])):
            return union_by_name(map(self.rows_of, parts)).filter(predicate)
        dfs = (
            self.rows_of(part).withColumn("_age", F.lit(age))
            for age, part in enumerate(parts)
        )
        join_inputs = union_by_name(dfs), self._replaced(parts[:-1], key)
        # The extra join key preserves skew splitting when a downstream join uses the same key.
        rows, replaced = (
            df.filter(predicate).withColumn("_hash", F.hash(*key)) for df in join_inputs
        )
        joined = join_lookup(rows, replaced, [*key, "_hash"])
        return joined.filter("_newest IS NULL OR _age <= _newest").drop(
            "_age", "_newest", "_hash"
        )

    def _write(
        self,
        rows: DataFrame,
        beneath: list[Commit],
        *,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
        key: Sequence[str] = (),
        cleared: DataFrame | None = None,
    ) -> Commit:
        def write_part(folder: str) -> dict:
            observed, observation = observe_metrics(rows, measures)
            observed.write.parquet(
                f"{folder}/rows", partitionBy=list(partition_by) or None
            )
            if cleared is not None:
                cleared.select(*key).write.parquet(f"{folder}/keys")
            return {
                **observation.get,
                "beneath": [part.name for part in beneath],
                "schema": rows.schema.jsonValue(),
                "partition_by": list(partition_by),
                "key": list(key),
                "lists_keys": cleared is not None,
            }

        return self.commits.add(write_part, tag)


def _get_upsert_key(parts: list[Commit]) -> list[str]:
    """Return the upsert key columns of ``parts``, or an empty list if there are no upserts."""
    return next((part["key"] for part in parts if part["key"]), [])
