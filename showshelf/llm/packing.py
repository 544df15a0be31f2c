"""Pack document pieces into as few training sequences as possible.

Bin packing is solved globally rather than per partition. Spark builds a histogram of piece lengths,
``bin_plan`` computes a packing plan from it, and Spark then assigns each piece a row number and
looks up the corresponding slot in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm.arrays import sizes_to_offsets
from showshelf.llm.bin_plan import BinPattern, plan_bins
from showshelf.llm.frames import unique_column_name, with_struct_fields
from showshelf.operators.ranking import number_rows
from showshelf.runtime import materialize_as_parquet


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Ties in length are broken by id, so the result is deterministic.
    Duplicate rows are packed as separate pieces. Only the histogram, at most ``capacity`` rows, is
    collected to the driver.
    """
    id_col = unique_column_name(pieces, "piece_row")
    rank_col = unique_column_name(pieces, "turn")
    indexed = materialize_as_parquet(
        pieces.withColumn(id_col, F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(indexed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    run_starts, sequence_ids, offsets, lengths, slot_counts = _plan_to_slot_runs(
        plan_bins(counts, capacity)
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        piece_idx = ranks.to_numpy() - 1
        run = np.searchsorted(run_starts, piece_idx, side="right") - 1
        repeat_idx, slot_idx = np.divmod(piece_idx - run_starts[run], slot_counts[run])
        fields = [
            sequence_ids[run] + repeat_idx,
            offsets[run] + slot_idx * lengths[run],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    sort_cols = ["length", "doc_id", "piece", id_col]
    ranked = number_rows(indexed.select(sort_cols), [], sort_cols, rank_col).select(
        id_col, rank_col
    )
    return with_struct_fields(
        indexed.join(ranked, id_col), assign_slots(rank_col)
    ).drop(id_col, rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``length`` and ordered ``pieces``."""
    metadata_cols = ("offset", "doc_id", "piece", "length")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*metadata_cols, "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.expr(
                "aggregate(parts.token_ids, X'', (ids, more) -> ids || more) AS token_ids"
            ),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def _plan_to_slot_runs(plan: Sequence[BinPattern]) -> tuple[np.ndarray, ...]:
    """Convert the plan into runs of equal-length slots, shortest first.

    Returns parallel arrays with each run's first piece index, first sequence id, offset within each
    sequence, piece length and slot count per sequence.
    """
    runs, sequence_id = [], 0
    for piece_lengths, repeats in plan:
        offset = 0
        for length, group in groupby(piece_lengths):
            slot_count = len(list(group))
            runs.append((length, sequence_id, offset, slot_count, repeats))
            offset += length * slot_count
        sequence_id += repeats
    lengths, sequence_ids, offsets, slot_count, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return (
        sizes_to_offsets(slot_count * repeats)[:-1],
        sequence_ids,
        offsets,
        lengths,
        slot_count,
    )
