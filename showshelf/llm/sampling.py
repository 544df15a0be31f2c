"""Size-bounded stratified sampling of classifier training data."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showshelf.llm.frames import deterministic_uniform
from showshelf.runtime import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rows: int, text_bytes: int
) -> DataFrame:
    """Return a deterministic stratified sample of distinct (``label``, ``text``) rows.

    ``labels`` has columns ``doc_id`` and ``label``. The sample is limited to ``rows`` untruncated
    texts and ``text_bytes`` bytes, split evenly across labels. If no text fits a label's byte quota,
    its shortest candidate is kept. Null ids, null labels and empty texts are dropped. Ids are
    sampled first, so only the selected texts are shuffled and each window processes at most a small
    multiple of ``rows`` narrow rows.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = valid_labels.groupBy("label").count().orderBy("label").take(rows + 1)
    if len(label_counts) > rows:
        raise ValueError(f"a sample of {rows} rows cannot cover all labels")
    num_labels = max(len(label_counts), 1)
    count_by_label = F.create_map(*map(F.lit, chain.from_iterable(label_counts)))
    label_size = count_by_label[F.col("label")] if label_counts else F.lit(0)
    row_quota = rows // num_labels
    byte_quota = text_bytes // num_labels

    label_window = Window.partitionBy("label")
    # A uniform draw times its label's row count approximates its rank within that label.
    expected_rank = F.col("draw") * label_size
    rank_cutoff = 2 * row_quota + 30
    sampled_ids = (
        valid_labels.withColumn("draw", deterministic_uniform("doc_id"))
        .filter(expected_rank < rank_cutoff)
        .distinct()
        .orderBy(expected_rank)
        .limit(rank_cutoff * num_labels)
        .withColumn("turn", F.row_number().over(label_window.orderBy("draw", "doc_id")))
        .filter(F.col("turn") <= row_quota)
    )
    candidate_texts = materialize(
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
        .selectExpr("*", "octet_length(text) AS size", "xxhash64(label, text) AS key")
    )
    fits_quota = F.col("size") <= byte_quota
    cumulative_bytes = F.sum(F.when(fits_quota, F.col("size"))).over(
        label_window.orderBy("turn", "key")
    )
    is_shortest = F.row_number().over(label_window.orderBy("size", "key")) == 1
    selected_keys = (
        candidate_texts.drop("text")
        .orderBy("turn", "key")
        .limit(row_quota * num_labels)
        .withColumn(
            "taken",
            F.when(fits_quota, cumulative_bytes <= byte_quota).otherwise(is_shortest),
        )
        .filter("taken")
    )
    return candidate_texts.join(F.broadcast(selected_keys), "key", "left_semi").select(
        "label", "text"
    )
