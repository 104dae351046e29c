"""Finding and masking personal data by weak supervision (Ratner et al., 2017), without UDFs.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. The patterns of
votes in a bounded sample give the labelers' reliabilities and a span classifier, which is then
applied to every text as a column expression. No text is shuffled.
"""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from wordtide.fields import named
from wordtide.functions.expressions import let, collection_literal, total
from wordtide.llm import label_model
from wordtide.llm.frames import as_valid_text
from wordtide.llm.pii_labelers import KINDS, LABELERS, Kind, extend_gazetteers

# Soft label for a candidate on which every labeler abstains.
UNSUPPORTED_CHANCE = 0.05
TRAINING_BYTES = 128 << 20

_CONTEXT_CHARACTERS = 48
_CONTEXT_BUCKETS = 128
_LENGTH_BUCKETS = 4
_LENGTH_STEP = 8
_SCAN_BLOCK = 128

# Weight layout per entity kind: a bias, then one per labeler, length bucket and context bucket.
_LENGTH_FEATURE_OFFSET = 1 + len(LABELERS)
_CONTEXT_FEATURE_OFFSET = _LENGTH_FEATURE_OFFSET + _LENGTH_BUCKETS
_NUM_WEIGHTS = _CONTEXT_FEATURE_OFFSET + _CONTEXT_BUCKETS


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic regression weights for each entity kind."""

    kinds: tuple[Kind, ...]
    accuracies: list[dict[str, float]]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        gazetteer: DataFrame | None = None,
        training_bytes: int = TRAINING_BYTES,
    ) -> SpanClassifier:
        """Train on the labeler votes for the candidate spans in ``docs``; no labels are needed.

        Each labeler has two outcomes per kind (the shape labeler has three), so the histogram has
        at most 96 x 4 x 128 rows per kind. A kind with few candidates falls back to the accuracies
        pooled over all kinds. With no candidates at all, the labelers are weighted equally.

        Args:
            gazetteer: Additional terms for the labelers; see ``pii_labelers.extend_gazetteers``.
            training_bytes: Approximate training size. Larger inputs are sampled by content hash.
        """
        kinds = KINDS if gazetteer is None else extend_gazetteers(gazetteer)
        text = as_valid_text(text_column)
        [(total_bytes,)] = docs.agg(total(octet_length(text))).collect()
        sample = docs.where(
            pmod(xxhash64(text), lit(max(total_bytes, 1))) < training_bytes
        )
        candidates = sample.select(inline(_find_candidate_spans(text, kinds)))
        histogram = (
            candidates.groupBy("votes", "source", "length", "context").count().collect()
        )
        rows = sorted((*rest, *votes) for votes, *rest in histogram)
        table = np.array(rows, np.int64).reshape(-1, 4 + len(LABELERS))
        (kind_ids, length, context, counts), votes = table[:, :4].T, table[:, 4:]

        pooled = label_model.estimate_accuracies(votes, counts)
        accuracies = []
        weights = []
        for mask in (kind_ids == kind_id for kind_id in range(len(kinds))):
            accuracy = label_model.estimate_accuracies(
                votes[mask], counts[mask], pooled
            )
            kind_weights = _fit_entity_weights(
                votes[mask], length[mask], context[mask], counts[mask], accuracy
            )
            accuracies.append(dict(zip(LABELERS, accuracy.tolist())))
            weights.append(kind_weights.tolist())
        return cls(kinds, accuracies, weights)

    def spans(self, text: Column) -> Column:
        """The personal data in a text, as ``(start, end, kind, base)`` by start, then kind."""
        weights_by_kind = collection_literal(self.weights, "array<array<double>>")

        def classify(candidate: Column, weights: Column) -> Column:
            margin = weights[0] + weights[_LENGTH_FEATURE_OFFSET + candidate["length"]]
            margin += weights[_CONTEXT_FEATURE_OFFSET + candidate["context"]]
            for labeler_idx in range(len(LABELERS)):
                margin += candidate["votes"][labeler_idx] * weights[1 + labeler_idx]
            return candidate["base"] | (margin > 0)

        def is_pii(candidate: Column) -> Column:
            return let(
                weights_by_kind[candidate["source"]],
                lambda weights: classify(candidate, weights),
            )

        return _drop_nested_spans(
            F.filter(_find_candidate_spans(text, self.kinds), is_pii), self.kinds
        )


def find_personal_data(
    docs: DataFrame, text_column: str = "text", classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add ``pii_spans``: structs ``(start, end, kind, base)`` in code points, end exclusive.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    ``base`` spans and always reported, even if they overlap. The classifier, by default fitted
    on ``docs``, adds spans that are not nested in another span. Null and empty texts have no spans.
    See :mod:`wordtide.llm` for long texts, duplicate rows, empty tables and column name conflicts.
    """
    classifier = classifier or SpanClassifier.fit(docs, text_column)
    return docs.withColumn("pii_spans", classifier.spans(as_valid_text(text_column)))


def mask_personal_data(
    docs: DataFrame, text_column: str = "text", classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``; overlapping spans share one tag.

    Texts without PII, including nulls, are left unchanged.
    """
    classifier = classifier or SpanClassifier.fit(docs, text_column)
    text = as_valid_text(text_column)

    def mask_spans(spans: Column) -> Column:
        masked = let(
            encode(text, "UTF-32"), lambda utf32: _replace_spans_with_tags(utf32, spans)
        )
        return when(size(spans) > 0, masked).otherwise(named(text_column))

    return docs.withColumn(text_column, let(classifier.spans(text), mask_spans))


def _fit_entity_weights(
    votes: np.ndarray,
    length: np.ndarray,
    context: np.ndarray,
    counts: np.ndarray,
    accuracies: np.ndarray,
) -> np.ndarray:
    """Fit one entity kind's logistic regression weights to the soft labels.

    Each candidate with votes is also included with its votes masked. The classifier thus learns
    from span length and the preceding word, and can accept a span on which all labelers abstain.
    """
    has_votes = votes.any(axis=1)
    labels = np.where(
        has_votes,
        label_model.compute_soft_labels(votes, accuracies),
        UNSUPPORTED_CHANCE,
    )
    masked_features = np.zeros((len(votes), _NUM_WEIGHTS))
    for feature_idx in (
        0,
        _LENGTH_FEATURE_OFFSET + length,
        _CONTEXT_FEATURE_OFFSET + context,
    ):
        masked_features[np.arange(len(votes)), feature_idx] = 1
    features = masked_features.copy()
    initial_weights = np.zeros(_NUM_WEIGHTS)
    features[:, 1:_LENGTH_FEATURE_OFFSET] = votes
    initial_weights[1:_LENGTH_FEATURE_OFFSET] = label_model.log_odds(accuracies)
    return label_model.fit_logistic(
        np.concatenate([features, masked_features[has_votes]]),
        np.concatenate([labels, labels[has_votes]]),
        np.concatenate([counts, counts[has_votes] / 2]),
        initial_weights,
    )


def _find_candidate_spans(text: Column, kinds: Sequence[Kind]) -> Column:
    """Return the candidate spans of all entity kinds, each with its votes and features."""
    hints = sorted({kind.hint for kind in kinds})

    def match_kind(text: Column, hint_flags: Column, kind_id: int) -> Column:
        kind = kinds[kind_id]

        def with_gaps(spans: Column) -> Column:
            fields = {
                "source": lit(kind_id),
                "spans": spans,
                "gaps": split(text, kind.pattern),
            }
            return when(size(spans) > 0, _named_struct(fields))

        matches = regexp_extract_all(text, lit(kind.pattern), 0)
        return when(hint_flags[hints.index(kind.hint)], let(matches, with_gaps))

    def match_all_kinds(text: Column) -> Column:
        return let(
            array(*map(text.rlike, hints)),
            lambda hint_flags: array(
                *(match_kind(text, hint_flags, i) for i in range(len(kinds)))
            ),
        )

    matches_by_kind = array_compact(let(text, match_all_kinds))
    return flatten(
        transform(matches_by_kind, lambda matches: _locate_matches(matches, kinds))
    )


def _locate_matches(matches: Column, kinds: Sequence[Kind]) -> Column:
    """Build candidates from one kind's matches, deriving offsets from match and gap lengths."""
    kind_id = matches["source"]
    spans = matches["spans"]
    gaps = matches["gaps"]

    def to_candidate(end: Column, i: Column) -> Column:
        context = right(gaps[i], lit(_CONTEXT_CHARACTERS))
        return let(
            context,
            lambda left_context: _build_candidate_span(
                kinds, kind_id, spans[i], left_context, end
            ),
        )

    end_deltas = transform(spans, lambda span, i: F.length(gaps[i]) + F.length(span))
    return transform(_prefix_scan(end_deltas, operator.add), to_candidate)


def _build_candidate_span(
    kinds: Sequence[Kind],
    kind_id: Column,
    span: Column,
    left_context: Column,
    end: Column,
) -> Column:
    def dispatch_by_kind(expr_fn: Callable[[Kind], Column]) -> Column:
        return coalesce(
            *(when(kind_id == i, expr_fn(kind)) for i, kind in enumerate(kinds))
        )

    last_word = lower(regexp_extract(left_context, r"(\p{L}++)\P{L}*+\z", 1))
    length_bucket = least(
        floor(F.length(span) / _LENGTH_STEP), lit(_LENGTH_BUCKETS - 1)
    )
    return _named_struct(
        {
            "source": kind_id,
            "start": end - F.length(span),
            "end": end,
            "base": dispatch_by_kind(lambda kind: kind.is_certain(span)),
            "votes": dispatch_by_kind(lambda kind: kind.votes(span, left_context)),
            "length": length_bucket.cast("int"),
            "context": pmod(F.hash(last_word), lit(_CONTEXT_BUCKETS)),
        }
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _drop_nested_spans(accepted: Column, kinds: Sequence[Kind]) -> Column:
    """Drop non-base spans that are nested in another span, and sort the rest."""
    kind_names = lit([kind.name for kind in kinds])

    def sort_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
        keyed = transform(spans, lambda span: struct(*key_fn(span), span.alias("span")))
        return sort_array(keyed)["span"]

    def drop_nested(spans: Column) -> Column:
        return let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["base"]
                | (span["end"] > _previous_or_zero(max_ends, i)),
            ),
        )

    outermost_first = sort_by(
        accepted, lambda span: [span["start"], -span["end"], ~span["base"]]
    )
    ordered = sort_by(let(outermost_first, drop_nested), lambda span: [span["start"]])
    return transform(
        ordered,
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            kind_names[span["source"]].alias("kind"),
            span["base"].alias("base"),
        ),
    )


def _replace_spans_with_tags(utf32: Column, spans: Column) -> Column:
    """Mask spans in UTF-32 text, whose fixed width allows random access by code point."""

    def slice_text(start: Column, end: Column) -> Column:
        encoded = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")

    def build_masked_text(max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = _previous_or_zero(max_ends, i)
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(utf32), 2))
        return concat_ws("", transform(spans, mask_span), suffix)

    return let(_prefix_scan(spans["end"], greatest), build_masked_text)


def _previous_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index - 1), lit(0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers.

    Appending to an array copies it, so blocks are scanned separately, followed by their totals.
    """

    def scan(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK)))

    def propagate_carries(blocks: Column, carries: Column) -> Column:
        def apply_carry(block: Column, i: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK), lambda x: combine(carries[i], x)
            )

        return flatten(transform(blocks, apply_carry))

    def merge_blocks(blocks: Column) -> Column:
        totals = scan(transform(blocks, lambda block: element_at(block, -1)))
        return let(totals, lambda carries: propagate_carries(blocks, carries))

    return let(let(values, scan_blocks), merge_blocks)
