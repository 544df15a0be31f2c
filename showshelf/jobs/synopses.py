"""Build an inverted index of the synopses and search it with BM25 ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import terms
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows
from showshelf.sources.commits import Commit
from showshelf.sources.warehouse import Warehouse

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def index_synopses(warehouse: Warehouse, descriptions: DataFrame) -> Commit:
    """Replace table ``synopsis_index``: a row per term and title, sorted by term within each file.

    Its commit records the number of ``documents`` with at least one term and their total ``terms``.
    """
    postings = (
        descriptions.select("anime_id", terms("synopsis").alias("terms"))
        .selectExpr(
            "anime_id",
            "size(terms) AS length",
            "posexplode_outer(terms) AS (place, term)",
        )
        .filter("term IS NOT NULL")
        .groupBy("term", "anime_id", "length")
        .agg(F.expr("count(*) AS uses"), F.expr("min(place) AS first_place"))
        .sortWithinPartitions("term", "anime_id")
    )
    corpus_stats = {
        "documents": "count_if(first_place = 0)",
        "terms": "coalesce(sum(uses), 0)",
    }
    return warehouse.table("synopsis_index").replace(postings, measures=corpus_stats)


def search_synopses(warehouse: Warehouse, queries: DataFrame) -> DataFrame:
    """For each ``state_id``, rank the titles matching any term of its ``search_text`` by BM25."""
    index = warehouse.table("synopsis_index")
    commit = index.commits.latest()
    postings = index.rows_of(commit)
    doc_count = commit["documents"]
    avg_doc_length = max(commit["terms"], 1) / max(doc_count, 1)

    query_terms = queries.withColumn(
        "term", F.explode(F.array_distinct(terms("search_text")))
    )
    doc_frequencies = (
        join_lookup(postings, query_terms.select("term"), ["term"], "left_semi")
        .groupBy("term")
        .count()
    )
    idf_weights = query_terms.join(doc_frequencies, "term").selectExpr(
        "state_id",
        "term",
        f"ln(1 + ({doc_count} - count + 0.5D) / (count + 0.5D)) AS rarity",
    )
    length_norm_sql = (
        f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / {avg_doc_length}D)"
    )
    bm25_sql = f"sum(rarity * ({BM25_K1}D + 1) * uses / (uses + {length_norm_sql}))"
    hits = (
        join_lookup(postings, idf_weights, ["term"], "inner")
        .groupBy("state_id", "anime_id")
        .agg(
            F.expr("count(*) AS matched_terms"),
            F.expr(f"round({bm25_sql}, 6) AS relevance"),
        )
    )
    return number_rows(hits, ["state_id"], [F.desc("relevance"), "anime_id"])
