"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.llm import curation
from showshelf.llm.corpus import in_fold, read_documents, read_table
from showshelf.llm.language_id import fit_language_id, identify_languages
from showshelf.llm.language_model import score_documents
from showshelf.llm.near_duplicates import near_duplicate_groups
from showshelf.llm.nearest import build_index, search_index
from showshelf.llm.packing import pack_pieces
from showshelf.llm.personal_data.detection import (
    find_personal_data,
    fit_crf,
    generate_weak_examples,
)
from showshelf.llm.quality import fit_quality, score_quality
from showshelf.llm.sharding import assign_shards, read_shards, write_shards
from showshelf.runtime import create_scratch_folder


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on 80% of the corpus."""
    scores = score_documents(read_documents(spark, data_dir), training=~in_fold(1, 5))
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back eight byte-balanced shards, clustered by source, language and length."""
    dimensions = ["source", "lang", "n_chars"]
    size_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    output_dir = create_scratch_folder(spark)
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents"), dimensions, 8, size_bytes
    )
    write_shards(sharded_docs, dimensions, output_dir)
    return read_shards(spark, output_dir).select(
        "doc_id",
        size_bytes.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% or higher five-word shingle overlap."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold=0.85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = curation.tokenize_documents(read_documents(spark, data_dir))
    piece_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(piece_checksums, curation.SEQUENCE_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling probabilities for a 50% token mix balanced on three dimensions."""
    mixture = curation.with_mixture(read_documents(spark, data_dir))
    return mixture.select(
        "doc_id", *curation.MIX_DIMENSIONS, "n_tokens", "probability", "selected"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on two thirds of the corpus."""
    model = fit_language_id(
        read_table(spark, data_dir, "documents").filter(~in_fold(1, 3))
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the regex matches."""
    crf = fit_crf(generate_weak_examples(read_table(spark, data_dir, "documents")))
    detections = find_personal_data(read_documents(spark, data_dir), crf)
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return detections.withColumn(
        "matches", F.expr("filter(spans, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matches, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans('matches')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good with a model fitted on 80% of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    model = fit_quality(read_table(spark, data_dir, "documents"), labels)
    return score_quality(read_documents(spark, data_dir), model).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= curation.MIN_QUALITY).cast("int").alias("predicted"),
    )
