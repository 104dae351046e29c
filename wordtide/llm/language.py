"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word backs off to its longest n-grams known to any language. A text's score is
the sum of its word scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from wordtide.fields import named
from wordtide.functions.expressions import collection_literal
from wordtide.llm import arrays
from wordtide.llm.frames import unused_column_name, as_valid_text, with_struct_fields
from wordtide.llm.words import Words, build_code_point_mask

UNDETERMINED = "und"
TRAINING_BYTES = 32 << 20
MAX_NGRAM_SIZE = 5

_LETTERS = r"[\p{L}\p{M}]"
_WHOLE_WORD = 0
# Pseudocount for a feature missing from a language, relative to the largest language's total.
_SMOOTHING_COUNT = 0.1
_SLOTS_PER_HALVING = 16
# Shorter n-grams also occur in gibberish; longer ones are often unseen even in a known language.
_FAMILIARITY_NGRAM_SIZE = 4
_COUNTS_SCHEMA = "lang string, size bigint, feature bigint, uses bigint"


class LanguageModel:
    """Sparse per-language log frequencies of words and their character n-grams."""

    def __init__(self, counts: pa.Table) -> None:
        """Build from ``lang``, n-gram ``size`` (0 for a word), ``feature`` hash and ``uses``."""
        counts = counts.sort_by([("feature", "ascending"), ("lang", "ascending")])
        self.languages = sorted(counts["lang"].unique().to_pylist())
        self._letters = build_code_point_mask(_LETTERS)
        lang_names = pa.array(self.languages, counts["lang"].type)
        lang_idx = pc.index_in(counts["lang"], lang_names).to_numpy()
        size, features, freqs = (
            counts[name].to_numpy() for name in ("size", "feature", "uses")
        )

        totals = np.zeros((MAX_NGRAM_SIZE + 1, len(self.languages)))
        np.add.at(totals, (size, lang_idx), freqs)
        unseen_prob = _SMOOTHING_COUNT / totals.max(axis=1, initial=1)
        self._gains = np.log(freqs / totals[size, lang_idx] / unseen_prob[size]).astype(
            np.float32
        )
        self._language = lang_idx
        feature_starts = arrays.run_starts(features)
        self._features = pd.Index(features[feature_starts].view(np.uint64))
        self._entries = np.append(feature_starts, len(features)).astype(np.int32)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        training_bytes: int = TRAINING_BYTES,
    ) -> LanguageModel:
        """Train on the labelled rows, or on a sample if they exceed ``training_bytes``.

        The limit keeps the model small enough to ship to every task. It is split evenly across
        languages, and sampling is deterministic because it depends only on the texts.
        """
        label = named(label_column).cast("string")
        text = as_valid_text(text_column)
        labelled = docs.select(label.alias("lang"), text.alias("text")).where(
            "lang IS NOT NULL"
        )
        words = explode(regexp_extract_all("text", lit(f"{_LETTERS}+"), 0)).alias(
            "word"
        )
        sampled_words = _sample_by_language(labelled, training_bytes).select(
            "lang", words
        )
        word_counts = sampled_words.groupBy("lang", "word").count()
        features = word_counts.mapInArrow(_FeatureCounter(), _COUNTS_SCHEMA).groupBy(
            "lang", "size", "feature"
        )
        return cls(features.agg(F.sum("uses").alias("uses")).toArrow())

    def predict(self, text: Column) -> Column:
        """Return a ``(lang_pred, score)`` struct for a non-null text."""
        return arrays.apply_in_chunks(
            self._predict, "lang_pred string, score double", text
        )

    def assess(self, text: Column) -> Column:
        """Like :meth:`predict`, but also return ``familiar``, the text's vocabulary coverage.

        The score only compares the trained languages, so it is high even for a text in none of
        them. An out-of-vocabulary word counts as the fraction of its 4-grams known to any language.
        """
        schema = "lang_pred string, score double, familiar double"
        return arrays.apply_in_chunks(partial(self._predict, assess=True), schema, text)

    def _predict(self, chunk: pa.Array, assess: bool = False) -> pa.Array:
        texts = chunk.to_pylist()
        extra_fields = {"familiar": np.zeros(len(texts))} if assess else {}
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        if self.languages:
            words = Words(texts, self._letters)
            codes, unique_hashes = pd.factorize(words.hashes)
            unique_idx = np.empty(len(unique_hashes), np.int64)
            unique_idx[codes] = np.arange(len(codes))
            word_counts = np.diff(words.offsets)
            text_idx = arrays.parent_indices(word_counts)
            lang_scores = self._word_scores(words, unique_idx).T.copy()
            scores = np.array(
                [np.bincount(text_idx, row[codes], len(texts)) for row in lang_scores]
            )
            # Words are far from independent, so normalise by the square root of the word count.
            scores = scores / np.sqrt(np.maximum(word_counts, 1))
            labels[has_letters] = np.array(self.languages, object)[
                scores.argmax(axis=0)
            ][has_letters]
            confidence[has_letters] = (
                1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)[has_letters]
            )
            if assess:
                num_known = np.bincount(
                    text_idx, self._familiarity(words, unique_idx)[codes], len(texts)
                )
                extra_fields["familiar"] = num_known / np.maximum(word_counts, 1)
        return arrays.struct_array(
            lang_pred=pa.array(labels, pa.string()), score=confidence, **extra_fields
        )

    def _familiarity(self, words: Words, indices: np.ndarray) -> np.ndarray:
        coverage = np.ones(len(indices))
        unseen = np.flatnonzero(self._features.get_indexer(words.hashes[indices]) < 0)
        word_idx, features = _features(words, indices[unseen], _FAMILIARITY_NGRAM_SIZE)
        num_known = np.bincount(
            word_idx, self._features.get_indexer(features) >= 0, len(unseen)
        )
        coverage[unseen] = num_known / np.maximum(
            np.bincount(word_idx, minlength=len(unseen)), 1
        )
        return coverage

    def _word_scores(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Score the selected words in each language by averaging their longest known features."""
        scores = np.zeros((len(indices), len(self.languages)))
        pending = np.arange(len(indices))
        for size in (_WHOLE_WORD, *range(MAX_NGRAM_SIZE, 0, -1)):
            word_idx, features = _features(words, indices[pending], size)
            rows = self._features.get_indexer(features)
            word_idx = word_idx[rows >= 0]
            rows = rows[rows >= 0]
            num_entries = self._entries[rows + 1] - self._entries[rows]
            entries = arrays.ranges(self._entries[rows], num_entries)
            flat_idx = (
                np.repeat(word_idx, num_entries) * len(self.languages)
                + self._language[entries]
            )
            sums = np.bincount(
                flat_idx, self._gains[entries], len(pending) * len(self.languages)
            )
            num_known = np.bincount(word_idx, minlength=len(pending))
            scores[pending] = (
                sums.reshape(-1, len(self.languages))
                / np.maximum(num_known, 1)[:, None]
            )
            pending = pending[num_known == 0]
        return scores


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its softmax confidence ``score``, from 0 to 1.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties, such as for an unknown script, resolve to the first language in sort order.
    See :mod:`wordtide.llm` for long texts, duplicate rows, empty tables and column name conflicts.
    """
    return with_struct_fields(docs, model.predict(as_valid_text(text_column)))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
    min_familiar: float = 0.5,
) -> DataFrame:
    """Filter to rows that score above ``min_score`` in one of ``languages`` (default: any).

    Vocabulary coverage must also be at least ``min_familiar``, which excludes gibberish and
    languages the model was not trained on.
    """
    temp_col = unused_column_name(docs)
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    condition = col(temp_col)["lang_pred"].isin(allowed) & (
        col(temp_col)["score"] > min_score
    )
    condition &= col(temp_col)["familiar"] >= min_familiar
    return (
        docs.withColumn(temp_col, model.assess(as_valid_text(text_column)))
        .where(condition)
        .drop(temp_col)
    )


class _FeatureCounter:
    """Converts batches of ``(lang, word, count)`` into word and n-gram feature counts."""

    def __init__(self) -> None:
        self._letters = build_code_point_mask(_LETTERS)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["word"].to_pylist(), self._letters)
            row_idx = arrays.parent_indices(np.diff(words.offsets))
            for size in range(MAX_NGRAM_SIZE + 1):
                word_idx, features = _features(words, np.arange(len(row_idx)), size)
                rows = batch.select(["lang", "count"]).take(row_idx[word_idx])
                keys = {"lang": rows["lang"], "size": np.full(len(word_idx), size)}
                keys["feature"] = features.view(np.int64)
                grouped = pa.table({**keys, "uses": rows["count"]}).group_by(
                    list(keys), False
                )
                totals = grouped.aggregate([("uses", "sum")]).rename_columns(
                    {"uses_sum": "uses"}
                )
                yield from totals.to_batches()


def _features(
    words: Words, indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the selected words or their n-grams; return positions in ``indices`` and the hashes.

    N-grams of two or more characters include the spaces around the word.
    """
    if size == _WHOLE_WORD:
        return np.arange(len(indices)), words.hashes[indices]
    padding = int(size > 1)
    padded_starts = words.starts[indices] - padding
    counts = np.maximum(words.ends[indices] + padding - padded_starts - size + 1, 0)
    starts = arrays.ranges(padded_starts, counts)
    return arrays.parent_indices(counts), words.hash_of(
        starts, starts + size
    ) + np.uint64(size)


def _sample_by_language(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample the texts of each language up to an equal share of ``max_bytes``.

    Texts are hashed into slots of geometrically increasing size, about a thousand per language.
    Slots are selected greedily while they fit; each language's smallest is always included.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1).cast("double") + 1
    with_slot = labelled.withColumn("slot", floor(log2(text_hash) * _SLOTS_PER_HALVING))
    slot_sizes = (
        with_slot.groupBy("lang", "slot").agg(F.sum(octet_length("text"))).collect()
    )
    selected_slots = {lang: [] for lang, _, _ in slot_sizes}
    bytes_per_lang = max_bytes // max(1, len(selected_slots))
    used_bytes = Counter()
    within_limit = sum(size for _, _, size in slot_sizes) <= max_bytes
    for size, slot, lang in sorted(row[::-1] for row in slot_sizes):
        if (
            within_limit
            or not used_bytes[lang]
            or used_bytes[lang] + size <= bytes_per_lang
        ):
            selected_slots[lang].append(slot)
            used_bytes[lang] += size
    slots = collection_literal(selected_slots, "map<string, array<bigint>>")[
        col("lang")
    ]
    return with_slot.where(array_contains(slots, col("slot")))
