"""Training data pipeline: filter, deduplicate, decontaminate, mask and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names. Texts are never truncated, nulls in
columns that a stage does not read are preserved, and empty input produces empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wordtide.llm.decontamination import drop_contaminated
from wordtide.llm.frames import stored
from wordtide.llm.language import LanguageModel, keep_languages
from wordtide.llm.pieces import encode_pieces
from wordtide.llm.pii import mask_personal_data
from wordtide.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from wordtide.llm.simhash import drop_near_duplicates

log = logging.getLogger(__name__)


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep the documents that are confidently identified as one of the languages of ``model``.

    By default, the model is fitted on the labelled documents. Gibberish, other languages, null
    texts, texts without letters and ties between languages are dropped. Duplicate rows and rows
    without a label or id are classified like any other. If the model has no languages, a warning
    is logged and all rows are kept.
    """
    model = model or LanguageModel.fit(docs)
    if not model.languages:
        log.warning("No text has a language label, so none is filtered by language")
        return docs
    return keep_languages(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null ids sort last. Null texts and texts without words form a single group. Different texts
    that share an id are treated as separate documents.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the benchmark table in ``sf_dir``.

    Rows are matched on text alone, regardless of id, so duplicates are kept or dropped together.
    Null and empty texts are kept, and null benchmark items are ignored.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with tags, and bring any column ``n_chars`` up to date.

    Every row stays, repeats included. Overlapping spans share one tag, and a null text stays null,
    with a null ``n_chars``.
    """
    updates = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return mask_personal_data(docs).withColumns(updates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece sampling, seeded by its id, which may be null.

    Duplicate rows get the same pieces, and null or empty texts get none. Existing ``piece_ids``,
    ``n_pieces`` and ``round_trip`` columns are overwritten.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
