"""SimHash fingerprinting and neighbour search within a Hamming radius.

Each term adds its weight at the bits set in its hash and subtracts it at the others; the signs of
the sums form the fingerprint (Charikar, 2002). The search splits fingerprints into blocks. Two
that differ in at most ``radius`` bits agree on all but ``radius`` blocks, so they share a bucket
in the table keyed by the matching blocks (Manku, Jain and Das Sarma, "Detecting near-duplicates
for web crawling", 2007).

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.llm.frames import words
from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize

FINGERPRINT_BITS = 64

# Long words tend to be rare, so term length is a proxy for rarity. The length is packed into the
# low bits of the term's hash, so this mask is also its maximum.
_LENGTH_MASK = 15

# Each 64-bit sum packs two 32-bit counters, for fingerprint bits that are 32 positions apart.
_HALF_BITS = FINGERPRINT_BITS // 2
_BOTH_HALVES = (1 << _HALF_BITS) + 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and the 64-bit SimHash ``fingerprint`` of each full ``text``.

    Terms are lowercased words, weighted by ``min(length, 15) * (1 + floor(log2(count)))``. No
    corpus statistics are used, so identical texts get identical fingerprints in any corpus. A text
    that is null or has no words gets 0, and a bit whose weights tie is set to 0. Rows with the same
    keys are aggregated together, so duplicating a document's row does not change its fingerprint.
    """
    term_sql = (
        f"xxhash64(word) & ~{_LENGTH_MASK}L | least(length(word), {_LENGTH_MASK})"
    )
    count_sql = "last - coalesce(get(lasts, run - 1), -1)"
    weight_sql = (
        f"(terms[last] & {_LENGTH_MASK}) * (1 + floor(log2({count_sql} + 0.5D)))"
    )
    weighted_terms_df = (
        docs.select(F.struct(*keys).alias("key"), words(F.lower("text")).alias("words"))
        .selectExpr("key", f"sort_array(transform(words, word -> {term_sql})) AS terms")
        .selectExpr(
            "*",
            "filter(sequence(0, size(terms)), at -> !(get(terms, at) <=> get(terms, at + 1)))"
            " AS lasts",
        )
        .selectExpr(
            "key",
            f"transform(lasts, (last, run) -> struct(xxhash64(terms[last]), {weight_sql})) AS ballots",
        )
        .selectExpr("key", "inline_outer(ballots) AS (hash, weight)")
    )
    set_bit_sums = (
        f"sum((shiftright(hash, {bit}) & {_BOTH_HALVES}) * weight)"
        for bit in range(_HALF_BITS)
    )
    bit_weights_df = weighted_terms_df.groupBy("key").agg(
        F.sum("weight").alias("votes"),
        F.expr(f"array({', '.join(set_bit_sums)}) AS ayes"),
    )
    signs_sql = (
        f"if(2 * (pair & {(1 << _HALF_BITS) - 1}) > votes, 1L, 0L)"
        f" + if(2 * shiftright(pair, {_HALF_BITS}) > votes, {1 << _HALF_BITS}, 0L)"
    )
    bits_sql = f"transform(ayes, (pair, bit) -> shiftleft({signs_sql}, bit))"
    return bit_weights_df.selectExpr(
        "key.*", f"aggregate({bits_sql}, 0L, (a, b) -> a | b) AS fingerprint"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; unrelated texts score about 0.5."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def hamming_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, chunk_size: int = 1024
) -> DataFrame:
    """Find all other fingerprints within ``radius`` bits of each distinct non-null ``fingerprint``.

    Returns ``fingerprint``, ``copies`` (its row count in ``fingerprints_df``) and ``neighbours``
    (an array of structs with the same two fields). A fingerprint may have zero or more output rows,
    which together list each neighbour exactly once. Exact duplicates are counted but not paired.

    There is one hash table per combination of ``blocks - radius`` blocks; more blocks give more
    tables with longer keys. Buckets larger than ``chunk_size`` are compared chunk by chunk in
    separate tasks, so no bucket is truncated.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    masks_sql = (
        f"array({', '.join(f'{mask}L' for mask in _table_masks(radius, blocks))})"
    )
    bucket_keys = ["table", "key"]
    by_fingerprint = (
        fingerprints_df.select("fingerprint").dropna().groupBy("fingerprint")
    )
    entries_df = materialize(
        by_fingerprint.agg(F.count("*").alias("copies"))
    ).selectExpr(
        "struct(fingerprint, copies) AS member",
        f"posexplode({masks_sql}) AS (table, mask)",
    )
    entries_df = entries_df.selectExpr(
        "member", "table", "member.fingerprint & mask AS key"
    )
    candidate_buckets_df = entries_df.groupBy(bucket_keys).count().filter("count > 1")
    chunk_counts_df = candidate_buckets_df.selectExpr(
        *bucket_keys, f"ceil(count / {chunk_size}) AS parts"
    )
    chunks_df = (
        join_lookup(entries_df, chunk_counts_df, bucket_keys, "inner")
        .groupBy(
            *bucket_keys,
            "parts",
            F.expr("pmod(xxhash64(member.fingerprint), parts) AS part"),
        )
        .agg(F.collect_list("member").alias("members"))
        .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
    )
    other_chunks_df = chunks_df.selectExpr(
        *bucket_keys, "other AS part", "part AS other", "members AS others"
    )

    xor_sql = "(member.fingerprint ^ near.fingerprint)"
    matched_earlier_sql = (
        f"exists(slice({masks_sql}, 1, table), mask -> {xor_sql} & mask = 0)"
    )
    is_neighbour_sql = (
        f"bit_count({xor_sql}) BETWEEN 1 AND {radius} AND NOT {matched_earlier_sql}"
    )
    neighbours_sql = (
        "transform(members, member -> struct(member.fingerprint, member.copies,"
        f" filter(others, near -> {is_neighbour_sql}) AS neighbours))"
    )
    return chunks_df.join(other_chunks_df, [*bucket_keys, "part", "other"]).selectExpr(
        f"inline(filter({neighbours_sql}, entry -> size(entry.neighbours) > 0))"
        " AS (fingerprint, copies, neighbours)"
    )


def count_near_duplicates(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits; 0 for a null fingerprint."""
    exact_df = (
        fingerprints_df.select("fingerprint")
        .dropna()
        .selectExpr("fingerprint", "1L AS rows")
    )
    near_df = hamming_neighbours(fingerprints_df, radius, blocks).selectExpr(
        "fingerprint", "aggregate(neighbours.copies, 0L, (a, b) -> a + b) AS rows"
    )
    counts_df = (
        exact_df.union(near_df)
        .groupBy("fingerprint")
        .agg(F.expr("sum(rows) - 1 AS n_near"))
    )
    return join_lookup(
        fingerprints_df.drop("n_near"), counts_df, ["fingerprint"]
    ).withColumn("n_near", F.zeroifnull("n_near"))


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return each hash table's key bitmask as a signed 64-bit integer."""
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]
