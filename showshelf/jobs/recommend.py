"""Embed titles, store recommendations, and refresh them incrementally as vectors change."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.models.sentences import encode_sentences
from showshelf.plans import recommendations
from showshelf.plans.terms import build_feature_texts
from showshelf.runtime import run_concurrently, materialize
from showshelf.sources.commits import Commit
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def embed_titles(
    warehouse: Warehouse, descriptions: DataFrame, model_dir: str
) -> DataFrame:
    """Replace table ``text_vectors`` with a pretrained model's ``embedding`` of every title's text.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``; this package ships no model.
    """
    table = warehouse.table("text_vectors")
    texts = build_feature_texts(descriptions)
    model_files = (f"{model_dir}/{name}" for name in ("model.onnx", "tokenizer.json"))
    return table.rows_of(table.replace(encode_sentences(texts, *model_files)))


def publish_recommendations(
    warehouse: Warehouse, similar_titles: DataFrame, name: str = "similar_titles"
) -> DataFrame:
    """Replace the title table ``name`` and return the stored rows."""
    table = warehouse.title_table(name)
    _log.info("%s: %d recommendations", name, table.replace(similar_titles)["rows"])
    return table.read()


class RecommendationStore:
    """One version of the exact-search recommendations and their source vectors.

    Both are written in one atomic commit, so an interruption leaves either the old or the new pair.
    """

    def __init__(self, warehouse: Warehouse, commit: Commit | None = None):
        self._warehouse = warehouse
        self.commit = commit or warehouse.commits("recommendations").latest()
        version = Warehouse(warehouse.spark, self.commit.folder)
        self.vectors = version.read("vectors")
        self.similar = version.title_table("similar_titles")

    @classmethod
    def build(
        cls, warehouse: Warehouse, descriptions: DataFrame, vectors: DataFrame
    ) -> RecommendationStore:
        """Run a similarity search for every title and store the result as the latest version."""
        similar_titles = recommendations.similar_titles(descriptions, vectors)
        return cls._store(warehouse, vectors, similar_titles, {})

    def refresh(
        self, descriptions: DataFrame, updates: DataFrame
    ) -> RecommendationStore:
        """Apply a log of vector inserts, updates and deletes; ``descriptions`` must be unchanged.

        The result matches a full search on the updated vectors. Its commit counts the ``new``,
        ``changed`` and ``withdrawn`` vectors and the recomputed titles (``searched``). Nothing is
        written if the updates are all no-ops.
        """
        changes = materialize(
            recommendations.detect_vector_changes(self.vectors, updates)
        )
        counts = dict(changes.groupBy("change").count().collect())
        if not counts:
            return self
        vectors = recommendations.apply_vector_changes(self.vectors, changes)
        existing = self.similar.read()
        stale_titles = materialize(recommendations.find_stale_titles(existing, changes))
        similar_titles = recommendations.refresh_similar_titles(
            descriptions, vectors, existing, stale_titles
        )
        metrics = {
            change: counts.get(change, 0)
            for change in recommendations.VECTOR_CHANGE_TYPES
        }
        metrics["searched"] = stale_titles.join(
            descriptions, "anime_id", "left_semi"
        ).count()
        _log.info("vectors and titles of the refresh: %s", metrics)
        return self._store(self._warehouse, vectors, similar_titles, metrics)

    def compared_with(self, previous: RecommendationStore) -> DataFrame:
        """Return the recommendations with ``previous_position`` and ``vector_change`` added."""
        previous_positions = previous.similar.read().selectExpr(
            "anime_id", "similar_id", "position AS previous_position"
        )
        updates = self.vectors.withColumn("update_id", F.lit(0))
        changes = recommendations.detect_vector_changes(previous.vectors, updates)
        similar_titles = self.similar.read()
        return (
            similar_titles.join(previous_positions, ["anime_id", "similar_id"], "left")
            .join(changes, "anime_id", "left")
            .selectExpr(
                *similar_titles.columns,
                "previous_position",
                "nvl(change, 'unchanged') AS vector_change",
            )
        )

    @classmethod
    def _store(
        cls,
        warehouse: Warehouse,
        vectors: DataFrame,
        similar_titles: DataFrame,
        metrics: Mapping[str, int],
    ) -> RecommendationStore:
        def write_version(folder: str) -> Mapping[str, int]:
            version = Warehouse(warehouse.spark, folder)
            rows_by_table = {
                version.table("vectors"): vectors.select("anime_id", "embedding"),
                version.title_table("similar_titles"): similar_titles,
            }
            run_concurrently(
                warehouse.spark,
                rows_by_table,
                lambda table: table.replace(rows_by_table[table]),
            )
            return metrics

        return cls(warehouse, warehouse.commits("recommendations").add(write_version))
