"""Tests for PII patterns, belief propagation and the trained CRF. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showshelf.llm import queries
from showshelf.llm.corpus import read_table
from showshelf.llm.personal_data.detection import (
    find_personal_data,
    fit_crf,
    redact_personal_data,
    generate_weak_examples,
)
from showshelf.llm.personal_data.mentions import NUM_LABELS
from showshelf.llm.personal_data.patterns import PII_KINDS, find_pattern_spans
from showshelf.llm.personal_data.skip_chain import BeliefPropagation
from showshelf.llm.personal_data.weak_labels import plant_entities
from tests.comparison import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_documents,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"0 1 . . - @ _ + ( é 😀 a.b @c.d 255. 256. 0000007. 0000000 +1".split(),
    " ",
]


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(pa.array([text])).get(0, []) == find_reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} and {'0' * 5000}1.2.3.4 a@b.c"
    assert [span.kind for span in find_pattern_spans(pa.array([text]))[0]] == [
        "email",
        "ip",
    ]


@pytest.mark.parametrize(("closing_edge", "error"), [([], 0.01), ([(0, 3)], 0.03)])
def test_belief_propagation_approximates_exact_marginals(closing_edge, error):
    rng = np.random.default_rng(1)
    unary = rng.normal(size=(NUM_LABELS, 4))
    pairwise = rng.normal(size=(3, NUM_LABELS, NUM_LABELS))
    edges = [[(0, 1), (2, 3)], [(1, 2)], closing_edge]
    exact = np.zeros_like(unary)
    for labels in product(range(NUM_LABELS), repeat=4):
        edge_scores = (
            pairwise[kind, labels[a], labels[b]]
            for kind in range(3)
            for a, b in edges[kind]
        )
        exact[labels, range(4)] += np.exp(
            unary[labels, range(4)].sum() + sum(edge_scores)
        )
    endpoints = [tuple(np.array(pairs, int).reshape(-1, 2).T) for pairs in edges]
    actual = BeliefPropagation(unary, endpoints, pairwise).marginals()
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=error)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def field(sample):
    return fit_crf(generate_weak_examples(sample.filter("doc_id % 2 = 0")))


def redact_texts(spark, crf, texts):
    redacted = redact_personal_data(build_documents(spark, texts), crf)
    return [text for _, text in values(redacted, "doc_id", "text")]


def test_evidence_propagates_to_distant_mentions_in_same_document_only(spark, field):
    filler = " and so on" * 5000
    texts = [f"ask Dr. Tamira Velloso{filler} if Velloso is in", "see if Velloso is in"]
    texts += [f"ask Mrs. Velloso{filler} about the Vellosos too"]
    assert redact_texts(spark, field, texts) == [
        f"ask Dr. [NAME]{filler} if [NAME] is in",
        texts[1],
        f"ask Mrs. [NAME]{filler} about the [NAME] too",
    ]


def test_lowercase_repeat_mention_is_redacted_in_same_document_only(spark, field):
    filler = " and so on" * 5000
    texts = [f"ask Dr. Velloso{filler} if velloso is in", "see if velloso is in"]
    assert redact_texts(spark, field, texts) == [
        f"ask Dr. [NAME]{filler} if [NAME] is in",
        texts[1],
    ]


def test_redacts_uncapitalised_names_after_cue_but_not_common_words(spark, field):
    texts = [
        "dear velloso, welcome",
        "dear ולוסו, welcome",
        "the author of the",
        "dear",
        "velloso",
    ]
    assert redact_texts(spark, field, texts) == ["dear [NAME], welcome"] * 2 + texts[2:]


def test_overlapping_spans_are_reported_and_redacted_with_one_placeholder(spark, field):
    text = "😀 é +4222 2222 2222 24 or a.b@10.0.0.1"
    docs = with_conflicting_columns(documents(spark, [(None, text)] * 2), "spans")
    expected = [("phone", 4, 22, True), ("email", 26, 38, True), ("ip", 30, 38, True)]
    if is_valid_match("card", text[5:22]):
        expected.insert(1, ("card", 5, 22, True))
    assert values(find_personal_data(docs, field), "spans") == [(expected,)] * 2
    assert redact_texts(spark, field, [text]) == ["😀 é [PHONE] or [EMAIL]"]


def test_redaction_leaves_edge_case_texts_unchanged(spark, field):
    assert redact_texts(spark, field, EDGE_CASE_TEXTS) == EDGE_CASE_TEXTS
    assert redact_texts(spark, field, [None]) == [None]
    assert redact_texts(spark, field, []) == []


def test_untrained_crf_adds_no_spans(spark):
    untrained_crf = fit_crf(generate_weak_examples(build_documents(spark, [None, ""])))
    assert redact_texts(spark, untrained_crf, ["Dr. Velloso, a@b.c"]) == [
        "Dr. Velloso, [EMAIL]"
    ]


def test_precision_and_recall_on_synthetic_entities_in_held_out_texts(
    spark, sample, field
):
    held_out = values(sample.filter("doc_id % 4 = 1"), "text")
    texts, injected_spans = zip(*(plant_entities(text) for (text,) in held_out))
    detected = find_personal_data(build_documents(spark, texts), field).selectExpr(
        "doc_id", "inline(spans)"
    )
    crf_spans = set(values(detected.filter("NOT by_pattern").drop("by_pattern")))
    pattern_spans = set(values(detected.filter("by_pattern").drop("by_pattern")))
    expected = {
        (n, *span) for n, spans in enumerate(injected_spans) for span in spans
    } - pattern_spans
    assert len(crf_spans & expected) >= 0.93 * len(crf_spans)
    assert len(crf_spans & expected) >= 0.85 * len(expected)


def test_sample_spans_include_reference_matches_with_few_false_positives(
    spark, sample_dir, sample
):
    rows = (
        queries.personal_data_spans(spark, sample_dir).join(sample, "doc_id").collect()
    )
    for row in rows:
        spans = sorted(
            find_reference_spans(row.text),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(span_strings) <= set(row.spans.split(","))
    assert (
        np.mean([bool(row.spans) for row in rows if not re.search("[0-9]", row.text)])
        < 0.005
    )
