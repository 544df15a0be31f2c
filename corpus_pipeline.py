"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the previous stage's full output. Its result is materialized as Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most part of one stage. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.llm import curation
from showshelf.llm.corpus import read_documents, read_table
from showshelf.llm.frames import unique_column_name
from showshelf.llm.near_duplicates import drop_near_duplicates
from showshelf.llm.packing import pack_pieces
from showshelf.llm.personal_data.detection import (
    fit_crf,
    redact_personal_data,
    generate_weak_examples,
)
from showshelf.llm.quality import fit_quality, score_quality
from showshelf.runtime import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents, using a classifier trained on the corpus ``labels``."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    score_col = unique_column_name(docs, "quality")
    meets_threshold = F.col(score_col) >= curation.MIN_QUALITY
    return score_quality(docs, model, score_col).filter(meets_threshold).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (5-word shingles, 80% similarity), keeping each group's lowest id."""
    return drop_near_duplicates(docs, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``; no documents are dropped."""
    redacted_df = redact_personal_data(docs, fit_crf(generate_weak_examples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing across sources, languages and topics."""
    struct_col = unique_column_name(docs, "document")
    nested_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias(struct_col)
    )
    return curation.with_mixture(nested_df).filter("selected").select(f"{struct_col}.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed_df = pack_pieces(curation.tokenize_documents(docs), curation.SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
