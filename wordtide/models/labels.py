"""Prediction of a categorical field from words, to impute missing values and flag suspect ones."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from wordtide.models.evidence import (
    ALL_FOLDS,
    learn_weights,
    select_fold_model,
    score_labels,
    count_texts_by_word_and_label,
)
from wordtide.operators.corpus import Corpus
from wordtide.runtime import materialize
from wordtide.sources.store import Store

log = logging.getLogger(__name__)


def get_label_model_name(field: str) -> str:
    """Return the name under which a field's model weights and report are stored."""
    return f"label_model_{field}"


def train_label_model(corpus: Corpus, field: str, store: Store) -> DataFrame:
    """Train and store a model, and return ``(filename, <field>, predicted)`` for non-empty records.

    Labelled records get out-of-fold predictions. Their accuracy is stored with the model, along
    with that of a majority-class baseline.
    """
    label = col(field)
    model_name = get_label_model_name(field)
    records = corpus.where("nwords", lambda nwords: nwords > 0).documents(
        "filename", field
    )
    top_labels = records.dropna(subset=field).groupBy(field).count()
    top_labels = [
        tuple(row) for row in top_labels.orderBy(desc("count"), field).take(2)
    ]
    weights = materialize(
        learn_weights(count_texts_by_word_and_label(corpus, field, label))
    )

    scores = score_labels(corpus, weights, select_fold_model(label), field)
    predictions = materialize(
        _select_best_label(records, scores, _leave_one_out_mode(label, top_labels))
    )
    [(num_labelled, num_correct)] = predictions.agg(
        F.count(label), count_if(label == col("predicted"))
    ).collect()
    report = {
        "labelled": num_labelled,
        "commonest_label": top_labels[0][0] if top_labels else None,
        "held_out_accuracy": num_correct / num_labelled if num_labelled else None,
        "commonest_label_accuracy": (
            top_labels[0][1] / num_labelled if num_labelled else None
        ),
    }
    log.info("Model of %s: %s", field, report)
    with store.transaction():
        store.replace({model_name: weights.where(col("model") == ALL_FOLDS)})
        store.set(model_name, report)
    return predictions


def predict_labels(corpus: Corpus, field: str, store: Store) -> DataFrame:
    """Apply a field's stored model to any corpus and return ``(filename, predicted)``."""
    model_name = get_label_model_name(field)
    scores = score_labels(corpus, store.read(model_name), lit(ALL_FOLDS))
    return _select_best_label(
        corpus.documents("filename"),
        scores,
        lit(store.get(model_name)["commonest_label"]),
    )


def _select_best_label(
    records: DataFrame, scores: DataFrame, fallback_label: Column
) -> DataFrame:
    best_label = min_by("label", struct(-col("score"), "label")).alias("predicted")
    predictions = records.join(
        scores.groupBy("filename").agg(best_label), "filename", "left"
    )
    return predictions.withColumn("predicted", coalesce("predicted", fallback_label))


def _leave_one_out_mode(label: Column, top_labels: list[tuple[str, int]]) -> Column:
    """Return the most frequent label excluding the current record, always one of the top two."""
    if not top_labels:
        return lit(None)
    (top_label, top_count), *rest = top_labels
    remaining = sorted(
        (-count, name) for name, count in [(top_label, top_count - 1), *rest] if count
    )
    return when(label == top_label, remaining[0][1] if remaining else None).otherwise(
        top_label
    )
