"""Near-duplicate detection with HyperMinHash, verified against the full shingle sets.

1. Sketch every document. Documents with identical shingle sets are represented by the lowest id.
2. Apply LSH banding to the registers so that similar sketches share buckets.
3. Within each bucket, cluster candidates using the collision-corrected Jaccard estimate.
4. Within each cluster, link documents by the exact Jaccard similarity of their shingle sets.

Steps 3 and 4 produce spanning forests rather than pairs (see ``linking``), and only the texts of
candidates are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm import arrays, hyperminhash
from showshelf.llm.frames import might_contain
from showshelf.llm.linking import link_within_groups
from showshelf.llm.texts import iter_batch_slices
from showshelf.operators.components import connected_components
from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize, materialize_as_parquet

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch binary"

# Documents with more shingles than this count proportionally more toward the chunk size.
_TYPICAL_SHINGLE_COUNT = 2048
_MATRIX_CELLS = 1 << 22
_SALT_BUCKETS = 256


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-5,
    chunk: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Each document is treated as a set of ``width``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. There are no false positives. For a pair exactly at the threshold, banding
    and estimation each have a false negative probability of at most ``miss_rate``. Each task
    compares about ``chunk`` by ``chunk`` documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` (true
    for that document). Null or blank texts are never linked. Rows that share an id count as one
    document, and rows with a null id are kept and have no component.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketched = materialize_as_parquet(
        texts.mapInArrow(partial(_sketch_batches, width=width), _SKETCH_SCHEMA)
    )
    valid_docs = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize_as_parquet(
        valid_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            *(F.any_value(name).alias(name) for name in ("n_shingles", "sketch")),
        )
    )
    duplicate_edges = _min_id_per_component(
        valid_docs.selectExpr("doc_id AS node", "digest AS component")
    )

    buckets = _find_candidate_buckets(
        nodes, hyperminhash.band_width(threshold, miss_rate)
    )
    is_candidate = partial(
        _passes_estimated_jaccard,
        least=hyperminhash.min_jaccard_estimate(threshold, miss_rate),
    )
    sketches = nodes.drop("digest")
    clusters = connected_components(
        link_within_groups(
            buckets.withColumn("load", F.lit(1 / chunk)), sketches, is_candidate
        )
    )

    load_sql = f"least(greatest(n_shingles / {_TYPICAL_SHINGLE_COUNT}, 1) / {chunk}, 1) AS load"
    candidates = clusters.join(sketches, "node").selectExpr(
        "component AS group", "node", load_sql
    )
    is_similar = partial(
        _passes_exact_jaccard,
        threshold=Fraction(threshold).limit_denominator(),
        width=width,
    )
    edges = link_within_groups(
        candidates, texts.selectExpr("doc_id AS node", "text"), is_similar
    )

    components = connected_components(edges.union(duplicate_edges))
    return sketched.join(
        _min_id_per_component(components), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(lowest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, threshold, width)
        .filter("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _min_id_per_component(components: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its component's ``lowest`` id, salting to avoid skew."""
    salted = components.withColumn("salt", F.pmod(F.xxhash64("node"), _SALT_BUCKETS))
    min_ids = (
        salted.groupBy("component", "salt")
        .agg(F.min("node").alias("lowest"))
        .withColumn("lowest", F.expr("min(lowest) OVER (PARTITION BY component)"))
    )
    return join_lookup(salted, min_ids, ["component", "salt"]).selectExpr(
        "node AS doc_id", "lowest"
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            hashes, offsets = hyperminhash.shingle_sets(
                batch["text"][batch_slice], width
            )
            digests = arrays.segment_sums(
                np.column_stack([hashes, arrays.mix64(hashes)]), offsets
            )
            rows = np.arange(len(offsets))
            registers = hyperminhash.compute_sketches(hashes, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice],
                    "n_shingles": np.diff(offsets),
                    "digest": arrays.binary_array(digests.ravel(), 2 * rows),
                    "sketch": arrays.binary_array(
                        registers.ravel(), hyperminhash.BUCKETS * rows
                    ),
                }
            )


def _find_candidate_buckets(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return ``group`` and ``node`` rows for each LSH bucket with more than one node.

    Near-duplicates collide in most bands, so buckets with identical members are deduplicated.
    """
    band_keys_sql = ", ".join(
        f"xxhash64({band}, substring(sketch, {1 + 2 * band_width * band}, {2 * band_width}))"
        for band in range(hyperminhash.BUCKETS // band_width)
    )
    entries = nodes.selectExpr(f"explode(array({band_keys_sql})) AS group", "node")
    buckets = materialize(
        entries.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    return join_lookup(
        entries.filter(might_contain(buckets, "group")), buckets, ["group"], "inner"
    )


def _passes_estimated_jaccard(
    block: pa.Table, first: np.ndarray, second: np.ndarray, least: float
) -> np.ndarray:
    sketch_bytes, _ = arrays.bytes_and_offsets(block["sketch"].combine_chunks())
    sketches = sketch_bytes.view(np.uint16).reshape(-1, hyperminhash.BUCKETS)
    sizes = block["n_shingles"].to_numpy()
    estimator_args = (sketches[first], sizes[first], sketches[second], sizes[second])
    return hyperminhash.estimate_jaccard(*estimator_args) >= least


def _passes_exact_jaccard(
    block: pa.Table,
    first: np.ndarray,
    second: np.ndarray,
    threshold: Fraction,
    width: int,
) -> np.ndarray:
    """Check exact Jaccard similarity by multiplying incidence matrices in batches of shingles."""
    hashes, offsets = hyperminhash.shingle_sets(block["text"].combine_chunks(), width)
    order = np.argsort(hashes)
    is_first = np.append(True, np.diff(hashes[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = arrays.offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(first), len(second)), np.int64)
    num_shared = is_first[is_shared].sum()
    batch_size = max(_MATRIX_CELLS // block.num_rows, 1)
    for start in range(0, num_shared, batch_size):
        entries = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (block.num_rows, min(batch_size, num_shared - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        intersection += (incidence[first] @ incidence[second].T).astype(np.int64)
    sizes = np.diff(offsets)
    union = sizes[first, None] + sizes[second] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
