"""Detect personally identifiable information (PII) using weak supervision.

Strict patterns produce the base spans: email addresses, IP addresses, card and phone numbers. Loose
patterns generate many more candidates, which regex, gazetteer and context labelers vote on. The
first pass counts vote patterns across the corpus and fits a span classifier to them. The second
pass keeps the candidates the classifier accepts. Neither pass shuffles document text.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import split_batches_by_size
from zonelake.llm.documents import doc_id, text_or_empty
from zonelake.llm.pii_labelers import LABELERS, extract_span_features
from zonelake.llm.pii_patterns import KINDS, Span, build_span_mask, find_spans
from zonelake.llm.weak_supervision import SpanModel, fit_span_model

_SPANS_TYPE = "array<struct<kind string, start int, stop int, is_base boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "stop": pa.int32(),
    "is_base": pa.bool_(),
}

# One model per PII kind, since a labeler that is accurate on secrets may be uninformative on cards.
PiiModel = Mapping[str, SpanModel]


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Estimate labeler reliability and train the classifiers on all candidate spans."""
    schema = "kind string, profile array<int>, count bigint"
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_feature_vectors, schema
    )
    feature_counts = sorted(
        partial_counts.groupBy("kind", "profile").agg(F.sum("count")).collect()
    )

    def fit(kind: str) -> SpanModel:
        kind_rows = [
            [count, *features]
            for row_kind, features, count in feature_counts
            if row_kind == kind
        ]
        training_data = (
            np.array(kind_rows) if kind_rows else np.zeros((0, len(LABELERS) + 1))
        )
        return fit_span_model(training_data[:, 1:], training_data[:, 0], len(LABELERS))

    return {kind: fit(kind) for kind in KINDS}


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `doc_id` and PII `spans` for each input row.

    Each span has `kind`, `start`, an exclusive `stop` (both code point offsets) and `is_base`.
    Spans are sorted by kind in `KINDS` order, then by start. Base spans are always reported, even
    when different kinds overlap. Classifier spans never overlap another span; conflicts are
    resolved by highest probability, then earliest start. Empty documents have no spans.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(
        partial(_find_pii_in_batches, model), f"doc_id bigint, spans {_SPANS_TYPE}"
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `doc_id` and `text` for each input row, replacing `find_pii` spans with `[KIND]`."""
    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(
        partial(_redact_batches, model), "doc_id bigint, text string"
    )


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in batch["text"].cast("binary").to_pylist()
    ]


def _count_feature_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    texts = (
        text
        for batch in split_batches_by_size(batches)
        for text in _decode_texts(batch)
    )
    candidates = ((text, span) for text in texts for span in find_spans(text)[1])
    if counts := Counter(
        (span.kind, extract_span_features(text, span)) for text, span in candidates
    ):
        kinds, features = zip(*counts)
        features = pa.array(features, pa.list_(pa.int32()))
        yield pa.record_batch(
            {"kind": kinds, "profile": features, "count": list(counts.values())}
        )


def _detect_spans(model: PiiModel, text: str) -> list[tuple[str, int, int, bool]]:
    base_spans, candidates = find_spans(text)
    neg_log_odds = {
        span: -model[span.kind].log_odds(extract_span_features(text, span))
        for span in candidates
    }
    positive_spans = [span for span in candidates if neg_log_odds[span] < 0]
    spans = [(*span, True) for span in base_spans]
    span_mask = build_span_mask(len(text), base_spans) if positive_spans else None
    for span in sorted(
        positive_spans, key=lambda span: (neg_log_odds[span], span.start)
    ):
        if span_mask.find(1, span.start, span.stop) < 0:
            span_mask[span.start : span.stop] = b"\1" * (span.stop - span.start)
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _find_pii_in_batches(
    model: PiiModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        spans = [_detect_spans(model, text) for text in _decode_texts(batch)]
        spans_array = pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_array})


def _redact_batches(
    model: PiiModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def redact_text(text: str) -> str:
        spans = (Span(*span[:3]) for span in _detect_spans(model, text))
        parts, cursor = [], 0
        for kind, start, stop in sorted(
            spans, key=lambda span: (span.start, -span.stop)
        ):
            if stop > cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = stop
        return "".join([*parts, text[cursor:]])

    for batch in split_batches_by_size(batches):
        texts = pa.array(map(redact_text, _decode_texts(batch)), pa.string())
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
