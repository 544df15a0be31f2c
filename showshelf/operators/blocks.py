"""Block nested-loop search over a few very large pools, shuffling each row only once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.runtime import materialize

_MIN_SHARD_ROWS = 2048

# Each search task streams one run of candidates. These set the number of blocks in a run and the
# number of tasks that serialise it.
_BLOCKS_PER_RUN = 16
_PARTS_PER_RUN = 4


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    prune_hits: Callable[[pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Evaluate each query-candidate pair within a ``pool`` in exactly one call to ``search``.

    Both sides are hash-partitioned by ``id`` and materialised once, in blocks of at most
    ``block_rows`` rows. Their Cartesian product is read in place, whereas a shuffle would copy each
    row for every block it is paired with. Each task holds one shard of queries, streams one run of
    candidates and prunes its results incrementally with ``prune_hits``. The caller must merge the
    results across runs.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_queries, num_candidates = (max(df.count(), 1) for df in (queries, candidates))
    concurrent_shards = min(parallelism, math.ceil(num_queries / _MIN_SHARD_ROWS))
    num_shards = concurrent_shards * math.ceil(
        num_queries / (concurrent_shards * block_rows)
    )
    num_runs = math.ceil(num_candidates / (_BLOCKS_PER_RUN * block_rows))
    num_partitions = num_runs * min(
        _PARTS_PER_RUN, math.ceil(num_candidates / block_rows)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_by_pool: dict[object, pa.Table] = {}
        for batch in batches:
            for pool, *blocks in zip(
                batch["pool"].to_pylist(), batch["wanted"], batch["offered"]
            ):
                hits = search(
                    *(
                        pa.ipc.open_stream(block.as_buffer()).read_all()
                        for block in blocks
                    )
                )
                hits_by_pool[pool] = prune_hits(
                    pa.concat_tables([hits_by_pool.get(pool, hits[:0]), hits])
                )
        for hits in hits_by_pool.values():
            yield from hits.to_batches()

    query_blocks = _pack_blocks(queries, num_shards, block_rows).toDF(
        "own_pool", "wanted"
    )
    candidate_blocks = (
        _pack_blocks(candidates, num_partitions, block_rows)
        .toDF("pool", "offered")
        .coalesce(num_runs)
    )
    block_pairs = candidate_blocks.join(
        query_blocks.hint("shuffle_replicate_nl"), F.expr("pool <=> own_pool")
    )
    return block_pairs.mapInArrow(search_partition, schema)


def _pack_blocks(df: DataFrame, num_partitions: int, block_rows: int) -> DataFrame:
    """Materialise ``df`` in shared storage as one row per block: its pool and Arrow IPC bytes."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_rows):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_table(block)
            pool = block["pool"].take([0]).combine_chunks()
            yield pa.record_batch(
                {"pool": pool, "block": [sink.getvalue().to_pybytes()]}
            )

    schema = f"pool {df.schema['pool'].dataType.simpleString()}, block binary"
    partitioned = df.repartition(num_partitions, F.xxhash64("id")).sortWithinPartitions(
        "pool"
    )
    return materialize(partitioned.mapInArrow(serialize_blocks, schema))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Split batches sorted by pool into single-pool tables of at most ``block_rows`` rows."""
    buffered = None
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["pool"]).run_ends.to_pylist()]
        ):
            chunk = pa.table(batch[start:end])
            if buffered and buffered["pool"][0].as_py() != chunk["pool"][0].as_py():
                yield buffered
                buffered = None
            buffered = pa.concat_tables([buffered, chunk]) if buffered else chunk
            while buffered.num_rows > block_rows:
                yield buffered[:block_rows]
                buffered = buffered[block_rows:]
    if buffered:
        yield buffered
