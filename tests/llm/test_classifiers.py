"""Tests for language identification and quality scoring on handcrafted and held-out data."""

from __future__ import annotations

import random

import pytest

from showshelf.llm import queries
from showshelf.llm.corpus import read_table
from showshelf.llm.language_id import fit_language_id, identify_languages
from showshelf.llm.quality import fit_quality, score_quality
from showshelf.runtime import create_small_dataframe
from tests.comparison import get_physical_plan, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (1, "the thing is nothing with something thin and schlung", "en"),
        (2, "die Schlungen und Schlungs schlungt Übung übrig schön", "de"),
        (3, "привет мир", "ru"),
        (4, "zzz zzz", None),
        (5, None, "fr"),
    ]
    return fit_language_id(documents(spark, rows))


def predict_languages(spark, model, texts):
    docs = with_conflicting_columns(
        build_documents(spark, texts), "score", "lang_pred", "_fields"
    )
    predictions = values(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "_fields"
    )
    assert all(
        0 <= score <= 1 and passthrough == "mine"
        for *_, score, passthrough in predictions
    )
    return [language for _, language, *_ in predictions]


def test_known_word_takes_precedence_over_character_ngrams(spark, languages):
    assert predict_languages(spark, languages, ["SCHLUNG!", "schlunge"]) == ["en", "de"]


def test_unseen_words_back_off_to_shorter_ngrams(spark, languages):
    unseen = ["anything", "qübq", "qöq", "т"]
    assert predict_languages(spark, languages, unseen) == ["en", "de", "de", "ru"]


def test_language_id_does_not_truncate_long_texts(spark, languages):
    assert predict_languages(
        spark, languages, ["the " * 400_000 + "мир " * 500_000]
    ) == ["ru"]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, languages
):
    texts = [None, "", " \n", "12 + 3 😀 ́", "猫", "猫"]
    assert predict_languages(spark, languages, texts) == ["und"] * 4 + ["de"] * 2


def test_language_id_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_id(build_documents(spark, []))
    assert predict_languages(spark, model, ["text"]) == ["und"]
    assert predict_languages(spark, model, []) == []


def test_language_id_accuracy_on_held_out_sample(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).where("held_out")
    joined = predictions.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert (joined.lang == joined.lang_pred).mean() >= 0.98


def junk(seed):
    """Generate synthetic low-quality text."""
    return " ".join(
        random.Random(seed).choices(["BUY!!", "$$$", "###", "NOW%%", "|", "&&&"], k=90)
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.mark.parametrize("examples", [24, 200])
def test_quality_model_learns_from_small_and_large_training_sets(spark, examples):
    texts = [generate_text(n, 90, 200) if n % 4 else junk(n) for n in range(examples)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(examples)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    model = fit_quality(build_documents(spark, texts), labels(spark, label_rows))
    unseen = [generate_text(999, 90, 200), junk(999), junk(999), *EDGE_CASE_TEXTS]
    scored = score_quality(
        with_conflicting_columns(build_documents(spark, unseen), "score"), model
    )
    good, bad, duplicate, null, empty, *edge_cases = (
        score for _, score in values(scored, "doc_id", "score")
    )
    assert 0 <= bad == duplicate < 0.3 < 0.7 < good <= 1
    assert null == empty == 0
    assert all(0 <= score <= 1 for score in edge_cases)
    assert (
        get_physical_plan(scored.where("score > 0.5")).count(") ArrowEvalPython") == 1
    )


def test_quality_score_covers_entire_multi_megabyte_text(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels_df.where("doc_id % 5 > 0"))
    held_out = values(
        docs.join(labels_df.where("doc_id % 5 = 0"), "doc_id"), "quality", "text"
    )

    def build_long_text(quality, size_mib):
        text = "\n".join(text for label, text in held_out if label == quality)
        return (text * ((size_mib << 20) // len(text) + 1))[: size_mib << 20]

    clean = build_long_text(1, 8)
    dirty = build_long_text(0, 8)
    short_clean = build_long_text(1, 2)
    unseen = [
        clean,
        dirty,
        short_clean + dirty,
        dirty + short_clean,
        build_long_text(0, 2) + clean,
    ]
    scored = values(
        score_quality(build_documents(spark, unseen), model), "doc_id", "score"
    )
    good, bad, bad_tail, bad_head, good_tail = (score for _, score in scored)
    assert bad < bad_tail < 0.3 < 0.7 < good_tail < good
    assert bad_tail == pytest.approx(bad_head, abs=0.01)


def test_calibration_preserves_compression_savings_for_long_examples(spark):
    dirty = (" ".join(map(junk, range(n * 1000, n * 1000 + 1000))) for n in range(8))
    texts = [*dirty, *(generate_text(n, 90_000, 200) for n in range(8))]
    model = fit_quality(
        build_documents(spark, texts), labels(spark, [(n, n // 8) for n in range(16)])
    )
    assert model.savings[1] < -0.02 < 0.02 < model.savings[-2]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = build_documents(spark, ["a", "b"])
    model = fit_quality(docs, labels(spark, marks))
    assert values(score_quality(docs, model), "score") == [(score,)] * 2
    assert score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("length", [1, 40_000])
def test_quality_model_fits_with_one_example_per_class(spark, length):
    docs = build_documents(spark, ["a" * length, "b" * length, "a" * 9000])
    scored = score_quality(docs, fit_quality(docs, labels(spark, [(0, 0), (1, 1)])))
    assert all(0 <= score <= 1 for (score,) in values(scored, "score"))


def test_long_repetitive_texts_do_not_shrink_compression_dictionary(spark):
    texts = [f"spam{n} " * 15_000 for n in range(6)] + [
        generate_text(n, 400) for n in range(194)
    ]
    labels_df = labels(spark, [(n, int(n >= 100)) for n in range(200)])
    model = fit_quality(
        build_documents(spark, texts), labels_df, dictionary_bytes=100_000
    )
    assert min(map(len, model.dictionaries)) > 90_000


def test_quality_accuracy_on_held_out_sample(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).where("held_out")
    joined = scored.join(read_table(spark, sample_dir, "labels"), "doc_id").toPandas()
    assert (joined.quality == joined.predicted).mean() >= 0.92
    assert ((joined.quality - joined.score) ** 2).mean() < joined.quality.var() / 2
