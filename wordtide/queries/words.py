"""Tokenization, n-gram count and vocabulary queries over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wordtide.functions.tokens import replace_line_breaks
from wordtide.operators import audit, documents, vocabulary
from wordtide.operators.ngrams import NGRAM_LEVELS
from wordtide.plans import word_list
from wordtide.plans.layout import WORDS
from wordtide.queries.archive import Archive
from wordtide.sources.store import TSV


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word tokens and their positions for the latest transcript per filename."""
    return documents.explode_tokens(Archive(spark, data_dir).documents())


def tokenize_phonemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phoneme tokens and their positions for the latest phonetic transcript per filename."""
    texts = Archive(spark, data_dir).texts("phone_transcripts")
    return documents.explode_tokens(
        documents.tokenize_documents(texts, mode="phonemes")
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every n-gram of one to six tokens in each cataloged document."""
    return (
        Archive(spark, data_dir).corpus().counts(NGRAM_LEVELS, "filename", as_gram=True)
    )


def build_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words across all documents, write the word list as TSV, and read it back."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    word_list.build_word_list(store, archive.documents(), TSV)
    return store.reopen().read(WORDS)


def update_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the documents' word counts into the prebuilt TSV word list and flag new words."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(WORDS, file_format=TSV)
    existing = store.read(WORDS).select("word_id", lit(False).alias("is_new"))
    word_list.update_word_list(store, archive.documents(), TSV)
    return (
        store.reopen()
        .read(WORDS)
        .join(existing, "word_id", "left")
        .fillna({"is_new": True})
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add stems to the stored word table."""
    store = Archive(spark, data_dir).new_store(WORDS)
    word_list.add_stems(store)
    return store.reopen().read(WORDS).select("word_id", "word", "stem")


def search_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable words in the prebuilt word list, in original case and lowercase."""
    return vocabulary.build_lexicon(Archive(spark, data_dir).table("word_list"))


def unseen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest text for each filename that the previous run did not finish processing."""
    archive = Archive(spark, data_dir)
    latest = documents.latest_texts(archive.table("transcripts"), count_as="versions")
    return documents.filter_unprocessed_documents(
        latest, archive.table("completed_keys")
    ).select(
        "filename",
        "versions",
        "line_no",
        "feed",
        replace_line_breaks(col("text")).alias("text"),
    )


def unknown_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words missing from the prebuilt word list, with usage statistics for each."""
    archive = Archive(spark, data_dir)
    return audit.find_unknown_words(
        archive.documents("feed"), archive.table("word_list")
    )
