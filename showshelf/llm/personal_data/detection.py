"""Train the CRF on a corpus and use it to detect and redact PII in documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm.personal_data.mentions import OUTSIDE_LABEL, Mentions, Tokens
from showshelf.llm.personal_data.patterns import PII_KINDS, Span
from showshelf.llm.personal_data.skip_chain import SkipChainCRF
from showshelf.llm.personal_data.weak_labels import plant_entities
from showshelf.llm.sampling import sample_labelled_documents
from showshelf.llm.texts import iter_batch_slices

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FINDING_TYPE = pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())])

_BATCH_BYTES = 1 << 20

# A detected span as (kind, start, end, whether it came from a pattern match).
_Finding = tuple[str, int, int, bool]


def generate_weak_examples(
    docs: DataFrame, sample_rows: int = 400, sample_bytes: int = 1 << 20
) -> DataFrame:
    """Generate training examples (``text``, ``spans``) from a sample of unannotated documents.

    See ``weak_labels``. The sample has at most ``sample_rows`` texts and ``sample_bytes`` bytes.
    """

    def inject_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct(
            [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
        )
        for batch in batches:
            examples = map(plant_entities, batch["text"].to_pylist())
            yield pa.RecordBatch.from_struct_array(pa.array(list(examples), schema))

    constant_labels = docs.selectExpr("doc_id", "'text' AS label")
    return sample_labelled_documents(
        docs, constant_labels, sample_rows, sample_bytes
    ).mapInArrow(
        inject_entities,
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def fit_crf(examples: DataFrame, sample_rows: int = 2000) -> SkipChainCRF:
    """Train the CRF on ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    Pattern matches are labelled automatically. At most ``sample_rows`` examples, selected by text
    hash, are collected to the driver. With no examples, the CRF finds nothing beyond the patterns.
    """
    sample = (
        examples.select("text", "spans").orderBy(F.xxhash64("text")).limit(sample_rows)
    )
    texts, spans = (column.combine_chunks() for column in sample.toArrow().columns)
    tokens = Tokens(texts)
    labels = tokens.labels(
        {
            row: [
                Span(span["kind"], span["start"], span["end"])
                for span in row_spans or []
            ]
            for row, row_spans in enumerate(spans.to_pylist())
        }
    )
    return SkipChainCRF.fit(tokens, np.where(labels, labels, tokens.matched))


def find_personal_data(
    docs: DataFrame, crf: SkipChainCRF, least: float = 0.8
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``) for the PII in each full text.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by kind.
    All pattern matches are included, even where different kinds overlap. Outside those matches, the
    CRF adds mentions whose PII label meets the probability threshold ``least``. Null or empty texts
    have no spans. All rows are preserved and no shuffle is needed.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(list(_detect_spans(texts, crf, least)), pa.list_(_FINDING_TYPE))

    return docs.withColumn("spans", detect_pii("text"))


def redact_personal_data(
    docs: DataFrame, crf: SkipChainCRF, least: float = 0.8
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        redacted = map(
            _redact_text, texts.to_pylist(), _detect_spans(texts, crf, least)
        )
        return pa.array(list(redacted), pa.string())

    return docs.withColumn("text", redact_pii("text"))


def _detect_spans(
    texts: pa.Array, crf: SkipChainCRF, least: float
) -> Iterator[list[_Finding]]:
    for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
        tokens = Tokens(texts[batch_slice])
        mentions = crf.mentions(tokens)
        findings = {
            row: [(*span, True) for span in spans]
            for row, spans in tokens.patterns.items()
        }
        for row, span in _labelled_spans(mentions, crf.marginals(mentions), least):
            findings.setdefault(row, []).append((*span, False))
        for row in range(batch_slice.stop - batch_slice.start):
            yield sorted(
                findings.get(row, ()),
                key=lambda span: (span[1], PII_KINDS.index(span[0])),
            )


def _labelled_spans(
    mentions: Mentions, marginals: np.ndarray, least: float
) -> Iterator[tuple[int, Span]]:
    """Merge adjacent mentions with the same high-confidence label into ``(row, span)`` pairs."""
    labels = marginals.argmax(axis=0)
    is_confident = (labels != OUTSIDE_LABEL) & (marginals.max(axis=0) >= least)
    indices = np.flatnonzero(is_confident & (mentions.matched == OUTSIDE_LABEL))
    rows = mentions.rows[indices]
    labels = labels[indices]
    text_offsets = mentions.text_starts[rows]
    starts = mentions.starts[indices] - text_offsets
    ends = mentions.ends[indices] - text_offsets
    is_start = (rows != np.roll(rows, 1)) | (labels != np.roll(labels, 1))
    is_start |= starts != np.roll(ends, 1) + 1
    runs = np.column_stack(
        [
            rows[is_start],
            labels[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        ]
    )
    return (
        (row, Span(PII_KINDS[label - 1], start, end))
        for row, label, start, end in runs.tolist()
    )


def _redact_text(text: str | None, findings: list[_Finding]) -> str | None:
    if not findings:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
