"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Fixed patterns match the standard formats. A semi-Markov conditional random field (CRF) then
segments the remaining text to find what the patterns miss, such as national phone numbers,
dot-separated card numbers and spelled-out addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.llm.arrays import to_struct_array, offsets_of
from mortise.llm.pii_examples import Example, generate_synthetic_examples
from mortise.llm.pii_features import CANDIDATE_PATTERN, FEATURE_BITS, CandidateSpans
from mortise.llm.pii_patterns import KINDS, Span, find_pattern_spans
from mortise.llm.segment_crf import SegmentCrf, Segments
from mortise.llm.tasks import make_block_udf, valid_utf8_text, with_struct_fields

_SCHEMA = "pii array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiModel:
    """PII detector that combines fixed patterns with a trained CRF segmenter."""

    segmenter: SegmentCrf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> PiiModel:
        """Train on short annotated texts, ignoring spans that match no candidate segment."""
        candidates = CandidateSpans(
            pa.array([text for text, _ in examples], pa.string())
        )
        tokens = candidates.tokens
        starts, ends, features = map(np.hstack, zip(*candidates.segments()))
        bounds = zip(tokens.starts[starts].tolist(), tokens.ends[ends - 1].tolist())
        segment_by_bounds = {bound: segment for segment, bound in enumerate(bounds)}
        labels = np.zeros((len(KINDS), len(starts)), bool)
        for offset, (_, spans) in zip(tokens.origins.tolist(), examples):
            for kind, start, end in _merged(spans):
                if (
                    segment := segment_by_bounds.get((offset + start, offset + end))
                ) is not None:
                    labels[KINDS.index(kind), segment] = True

        text_idx = candidates.owners[starts]
        segments = Segments(starts + text_idx, ends + text_idx, features)
        offsets = tokens.offsets + np.arange(len(tokens.offsets))
        return cls(SegmentCrf.fit(segments, labels, offsets, 1 << FEATURE_BITS, l2=0.1))

    def find(self, texts: pa.Array) -> list[dict[Span, bool]]:
        """Map each text's spans, sorted by start and kind, to whether a pattern matched them."""
        results = [{} for _ in range(len(texts))]
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        )
        texts = texts.take(candidate_rows)
        matches = [find_pattern_spans(text) for text in texts.to_pylist()]
        for row, pattern_spans, crf_spans in zip(
            candidate_rows.to_pylist(), matches, self._added(texts, matches)
        ):
            by_pattern = dict.fromkeys(pattern_spans, True) | dict.fromkeys(
                crf_spans, False
            )
            results[row] = {
                span: by_pattern[span] for span in sorted(by_pattern, key=Span.order)
            }
        return results

    def _added(
        self, texts: pa.Array, pattern_spans: list[list[Span]]
    ) -> list[list[Span]]:
        """Return the spans from the best CRF segmentation of text not covered by a pattern."""
        candidates = CandidateSpans(texts)
        tokens = candidates.tokens
        is_covered = np.zeros(len(tokens.points), bool)
        for offset, spans in zip(tokens.origins, pattern_spans):
            for span in spans:
                is_covered[offset + span.start : offset + span.end] = True
        prefix_sum = offsets_of(is_covered)

        def drop_overlaps(segments: Segments) -> Segments:
            starts = tokens.starts[segments.starts]
            ends = tokens.ends[segments.ends - 1]
            return Segments(
                *(
                    field[..., prefix_sum[starts] == prefix_sum[ends]]
                    for field in segments
                )
            )

        crf_spans = [[] for _ in pattern_spans]
        for start, end, kind in zip(
            *self.segmenter.decode(map(drop_overlaps, candidates.segments()))
        ):
            row = candidates.owners[start]
            bounds = (
                np.array([tokens.starts[start], tokens.ends[end - 1]])
                - tokens.origins[row]
            )
            crf_spans[row].append(Span(KINDS[kind], *bounds.tolist()))
        return crf_spans


def fit_pii(
    documents: DataFrame,
    n_examples: int = 2400,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PiiModel:
    """Train a PII model on ``n_examples`` synthetic examples generated from the corpus.

    No annotations are required; see :mod:`mortise.llm.pii_examples`.
    """
    return PiiModel.fit(
        generate_synthetic_examples(
            documents, n_examples, id_col=id_col, text_col=text_col
        )
    )


def find_pii(
    documents: DataFrame, model: PiiModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``pii``, an array of spans with ``kind``, ``start``, ``end`` and ``by_pattern`` fields.

    Offsets are in code points, end exclusive. Spans are sorted by start, then kind; pattern matches
    of different kinds may overlap. Texts are not truncated, and null or empty texts have no spans.
    Rows are processed independently, so duplicates get identical results and an empty input gives
    an empty output. Other columns are preserved, except that an existing ``pii`` is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        rows = [
            [(*span, by_pattern) for span, by_pattern in spans.items()]
            for spans in model.find(texts)
        ]
        return to_struct_array(pii=pa.array(rows, pa.list_(_SPAN_TYPE)))

    return with_struct_fields(
        documents, make_block_udf(detect_batch, _SCHEMA)(valid_utf8_text(text_col))
    )


def redact_pii(
    documents: DataFrame, model: PiiModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without PII (including nulls) and all other columns are
    left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        detections = zip(texts, model.find(texts))
        results = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]
        return to_struct_array(redacted=pa.array(results, pa.string()))

    redacted = make_block_udf(redact_batch, "redacted string")(
        valid_utf8_text(text_col)
    )["redacted"]
    return documents.withColumn(text_col, F.coalesce(redacted, column(text_col)))


def _merged(spans: Sequence[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the first."""
    merged = []
    for span in sorted(spans, key=Span.order):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in _merged(spans):
        parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = end
    return "".join(parts) + text[prev_end:]
