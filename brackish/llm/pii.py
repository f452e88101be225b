"""Detect and redact PII using validated patterns and a conditional random field (CRF).

The CRF covers what patterns miss, such as names after a title, secrets, numbers in local formats
and obfuscated addresses. Detection is a single pass over the documents, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from brackish.llm.arrays import bounded_spans, lengths_to_offsets, unpack_binary
from brackish.llm.documents import unused_column_name, text_or_empty
from brackish.llm.pii_patterns import Span, find_pattern_spans
from brackish.llm.pii_tagger import Tagger
from brackish.runtime import spread

_BATCH_BYTES = 1 << 20
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, origin: string>>, redacted string"


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the detected PII ``spans``, and ``redacted_text`` with each replaced by ``<KIND>``.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and an ``origin`` of
    ``pattern`` or ``model``. Spans are sorted by start. All pattern spans are kept, even where
    different kinds overlap; model spans are added unless fully covered by pattern spans.

    All rows are returned. Detection depends only on each row's text, which is never truncated.
    A null or empty text has no spans and is left unchanged.
    """
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def detect_batch(texts: pa.Array) -> pa.Array:
        chunks = bounded_spans(unpack_binary(texts)[1], _BATCH_BYTES)
        rows = [
            row
            for start, end in chunks
            for row in _detect_and_redact(texts[start:end], tagger)
        ]
        return pa.array(rows, arrow_type)

    findings_col = unused_column_name(docs, "found")
    findings = F.col(findings_col)
    return (
        spread(docs)
        .withColumn(findings_col, detect_batch(F.make_valid_utf8(text_or_empty())))
        .withColumns(
            {
                "spans": findings["spans"],
                "redacted_text": F.coalesce(findings["redacted"], "text"),
            }
        )
        .drop(findings_col)
    )


def _detect_and_redact(
    texts: pa.Array, tagger: Tagger
) -> list[tuple[list[Span], str | None]]:
    data, offsets = unpack_binary(texts)
    model_spans = defaultdict(list)
    for row, *span in tagger.tag(texts):
        model_spans[row].append(span)
    trigger_offsets = np.flatnonzero((data - ord("0") < 10) | (data == ord("@")))
    candidate_rows = np.flatnonzero(np.diff(np.searchsorted(trigger_offsets, offsets)))

    findings = [([], None)] * len(texts)
    for row in {*model_spans, *candidate_rows.tolist()}:
        text = texts[row].as_py()
        spans = find_pattern_spans(text)
        if model_spans[row]:
            spans += [
                *_uncovered_model_spans(
                    data[offsets[row] : offsets[row + 1]], model_spans[row], spans
                )
            ]
            spans.sort(key=lambda span: span.start)
        findings[row] = spans, _redact(text, spans) if spans else None
    return findings


def _uncovered_model_spans(
    data: np.ndarray, model_spans: list[list], pattern_spans: list[Span]
) -> Iterator[Span]:
    """Yield model spans not covered by ``pattern_spans``, converted from bytes to code points."""
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    covered = np.zeros(char_offsets[-1], bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    for kind, start, end in model_spans:
        if not covered[char_offsets[start] : char_offsets[end]].all():
            yield Span(kind, int(char_offsets[start]), int(char_offsets[end]), "model")


def _redact(text: str, spans: list[Span]) -> str:
    """Replace spans with ``<KIND>`` placeholders, merging overlaps under the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
