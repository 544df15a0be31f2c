"""Exact top-k set overlap search that avoids a quadratic self-join on frequent items.

Owners of an infrequent item are paired by a direct join. A *hub*, an item with many owners, would
produce quadratically many pairs, so hubs are searched instead:

* Each owner's hubs are sorted by ascending frequency. Two owners are compared in the pool of their
  rarest shared hub, where only the remaining suffix of each list, its *tail*, matters.
* Owners with the same tail are interchangeable, so each tail is searched once and contributes only
  its top ``k + 1`` owners as candidates. The most frequent hub has a single tail, regardless of
  its number of owners.

A candidate outside that pool's top ``k + 1`` is outranked by ``k`` others on hubs alone. It can
only reach the top ``k`` by also sharing an infrequent item, in which case the direct join finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup, union_by_name
from showshelf.operators.ranking import top_k
from showshelf.operators.tiles import search_tiles
from showshelf.runtime import materialize

_TILE_ROWS = 8192


def _overlap_sort_order() -> list[Column | str]:
    return [F.desc("shared"), "other_size", "other"]


def find_top_overlaps(
    memberships: DataFrame, k: int, hub_above: int = 64, max_listed_hubs: int = 512
) -> DataFrame:
    """Return each owner's top ``k`` matches by most shared items, then smaller set, then lower id.

    ``memberships`` has integer columns ``owner`` and ``item``. The result has ``owner``, ``size``,
    ``other``, ``other_size``, ``shared`` and ``position``. The two thresholds select between exact
    strategies and never affect the result. An owner with more than ``max_listed_hubs`` hubs has too
    many to collect into one row and is joined directly.
    """
    memberships = memberships.selectExpr(
        "bigint(owner) AS owner", "bigint(item) AS item"
    ).distinct()
    item_counts = memberships.groupBy("item").agg(F.expr("count(*) AS reach"))
    with_item_counts = join_lookup(memberships, item_counts, ["item"])
    owner_stats = with_item_counts.groupBy("owner").agg(
        F.expr("count(*) AS size"), F.expr(f"count_if(reach > {hub_above}) AS hubs")
    )
    shared_items = materialize(
        join_lookup(with_item_counts.filter("reach > 1"), owner_stats, ["owner"])
        .withColumn(
            "listed", F.expr(f"reach > {hub_above} AND hubs <= {max_listed_hubs}")
        )
        .drop("hubs")
    )
    hub_items = shared_items.filter("listed")
    direct_items = shared_items.filter("NOT listed")
    pair_columns = ["owner", "size", "other", "other_size"]
    if hub_items.isEmpty():
        overlap_counts = (
            _join_on_shared_items(direct_items, direct_items)
            .groupBy(*pair_columns)
            .agg(F.expr("count(item) AS shared"))
        )
        return top_k(overlap_counts, ["owner"], _overlap_sort_order(), k)

    hub_lists = materialize(
        hub_items.groupBy("owner", "size").agg(
            F.expr("sort_array(collect_list(struct(reach, item))).item AS hubs")
        )
    )
    hub_pairs = _find_hub_candidates(hub_lists, k)
    candidate_pairs = union_by_name(
        [
            _join_on_shared_items(direct_items, shared_items),
            _join_on_shared_items(hub_items, direct_items),
            hub_pairs,
        ]
    )
    overlap_counts = candidate_pairs.groupBy(*pair_columns).agg(
        F.expr("count(item) AS shared")
    )
    for side in ("owner", "other"):
        hub_lookup = hub_lists.selectExpr(f"owner AS {side}", f"hubs AS {side}_hubs")
        overlap_counts = join_lookup(overlap_counts, hub_lookup, [side])
    shared_hubs_expr = (
        "coalesce(array_size(array_intersect(owner_hubs, other_hubs)), 0)"
    )
    totals = overlap_counts.selectExpr(
        *pair_columns, f"shared + {shared_hubs_expr} AS shared"
    )
    return top_k(totals, ["owner"], _overlap_sort_order(), k)


def _join_on_shared_items(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``item``, returning one row per shared item and pair of different owners."""
    other_owners = right.selectExpr("item", "owner AS other", "size AS other_size")
    pairs = join_lookup(
        left.select("item", "owner", "size"), other_owners, ["item"], "inner"
    )
    return pairs.filter("owner != other")


def _find_hub_candidates(hub_lists: DataFrame, k: int) -> DataFrame:
    """Return the candidates that could reach each owner's top ``k`` on shared hubs alone."""
    tails = hub_lists.selectExpr("*", "posexplode(hubs) AS (place, hub)").selectExpr(
        "owner", "size", "hub", "slice(hubs, place + 1, size(hubs)) AS tail"
    )
    candidates = top_k(tails, ["tail"], ["size", "owner"], k + 1).drop("position")
    hits = search_tiles(
        tails.select("hub", "tail").distinct(),
        candidates,
        ["hub"],
        lambda tile_queries, tile_candidates: _top_k_in_tile(
            tile_queries, tile_candidates, k + 1
        ),
        "tail array<bigint>, other bigint, other_size bigint, shared bigint",
        _TILE_ROWS,
    )
    top_hits = top_k(hits, ["tail"], _overlap_sort_order(), k + 1)
    pairs = join_lookup(tails, top_hits, ["tail"], "inner").filter("owner != other")
    return pairs.select("owner", "size", "other", "other_size")


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` candidate owners whose tails overlap most with each query tail."""
    candidates = candidates.sort_by([("size", "ascending"), ("owner", "ascending")])
    hubs = pc.list_flatten(candidates["tail"]).to_numpy()
    hub_order = np.argsort(hubs, kind="stable")
    hubs = hubs[hub_order]
    candidate_indices = pc.list_parent_indices(candidates["tail"]).to_numpy()[hub_order]

    k = min(k, candidates.num_rows)
    top_indices = np.empty((queries.num_rows, k), dtype=np.int64)
    top_counts = np.empty_like(top_indices)
    for row, tail in enumerate(queries["tail"].to_pylist()):
        spans = zip(
            np.searchsorted(hubs, tail), np.searchsorted(hubs, tail, side="right")
        )
        matched_indices = np.concatenate(
            [candidate_indices[start:end] for start, end in spans]
        )
        counts = np.bincount(matched_indices, minlength=candidates.num_rows)
        top_indices[row] = np.argsort(-counts, kind="stable")[:k]
        top_counts[row] = counts[top_indices[row]]
    tails = queries["tail"].cast(pa.list_(pa.int64()))
    return pa.table(
        {
            "tail": tails.take(np.repeat(np.arange(queries.num_rows), k)),
            "other": candidates["owner"].take(top_indices.ravel()),
            "other_size": candidates["size"].take(top_indices.ravel()),
            "shared": top_counts.ravel(),
        }
    )
