"""Analytical queries over the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.lookup import lookup
from wordtide.plans.exports import export_ngram_years
from wordtide.queries.archive import MONTH, MONTH_OF_YEAR, YEAR, Archive
from wordtide.studies import (
    change,
    composition,
    networks,
    phrases,
    speech,
    spellings,
    words,
)


def corpus_size_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts, words and speakers for every combination of series, year and genre."""
    fields = ("series", YEAR, "genre", "speaker")
    return composition.corpus_size_cube(
        Archive(spark, data_dir).corpus(*fields), *fields
    )


def composition_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each frequent word's yearly rate for changes in the mix of series."""
    corpus = Archive(spark, data_dir).corpus(YEAR, "series")
    return composition.composition_adjusted_trend(corpus, YEAR, "series")


def ngram_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yearly counts of all n-grams with at least ten occurrences, and read them back."""
    archive = Archive(spark, data_dir)
    return export_ngram_years(archive.corpus(YEAR), YEAR, archive.new_store())


def top_ngrams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most frequent n-grams for each length and year."""
    return phrases.top_ngrams(Archive(spark, data_dir).corpus(YEAR), YEAR)


def phrase_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most likely next words for each frequent phrase."""
    return phrases.phrase_completions(Archive(spark, data_dir).corpus())


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by how much more often their words co-occur than expected by chance."""
    return phrases.collocations(Archive(spark, data_dir).corpus())


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the n-grams first seen and last seen in each year."""
    return phrases.vocabulary_growth(Archive(spark, data_dir).corpus(YEAR), YEAR)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of n-grams covered at each of five vocabulary sizes."""
    return phrases.compute_vocabulary_coverage(Archive(spark, data_dir).documents())


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words significantly overrepresented in each series relative to the rest."""
    return words.distinctive_words(Archive(spark, data_dir).corpus("series"), "series")


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five keywords per document that are frequent in it and rare elsewhere."""
    return words.document_keywords(Archive(spark, data_dir).corpus())


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each word's occurrences are distributed across speakers."""
    dispersion = words.word_dispersion(
        Archive(spark, data_dir).corpus("speaker"), "speaker"
    )
    return dispersion.withColumnRenamed("groups", "speakers")


def lexical_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lexical diversity of each speaker."""
    return words.lexical_diversity(
        Archive(spark, data_dir).corpus("speaker"), "speaker"
    )


def trend_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each frequent word's yearly rate."""
    return change.trend_standard_errors(Archive(spark, data_dir).corpus(YEAR), YEAR)


def rising_and_falling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each frequent word's yearly rate."""
    return change.rising_and_falling_words(Archive(spark, data_dir).corpus(YEAR), YEAR)


def correlated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose yearly rates correlate with that of "test"."""
    return change.correlated_words(Archive(spark, data_dir).corpus(YEAR), YEAR, "test")


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of months in which a word's rate reached ten times its baseline."""
    return change.word_bursts(Archive(spark, data_dir).corpus(MONTH), MONTH)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seasonality of each frequent word's rate by month of the year."""
    return change.seasonal_profile(
        Archive(spark, data_dir).corpus(MONTH_OF_YEAR), MONTH_OF_YEAR
    )


def year_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the word distributions of each pair of years."""
    return change.year_divergence(Archive(spark, data_dir).corpus(YEAR), YEAR)


def word_context_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose context words changed from 2010 onward."""
    return change.word_context_shift(Archive(spark, data_dir).corpus(YEAR), YEAR)


def word_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by centrality in the directed bigram graph."""
    return networks.word_network_rank(Archive(spark, data_dir).corpus())


def collocation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words into connected components linked by strong collocations, such as names."""
    return networks.collocation_families(Archive(spark, data_dir).corpus())


def speaker_speech_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each speaker's speech rate and pause rate from word and phonetic transcripts."""
    archive = Archive(spark, data_dir)
    return speech.compute_speaker_profiles(
        archive.records("speaker", "duration"),
        archive.texts(),
        archive.texts("phone_transcripts"),
    )


def vowels_by_dialect_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vowel distribution for each dialect area and stress level."""
    archive = Archive(spark, data_dir)
    records = archive.records("speaker")
    for supplement, join_key, field in (
        ("speakers", "speaker", "hometown"),
        ("towns", "hometown", "dialect_area"),
    ):
        records = lookup(
            records, archive.side_table(supplement, join_key, field), join_key, "left"
        )
    return speech.compute_vowel_shares(
        records, archive.texts("phone_transcripts"), "dialect_area"
    )


def merge_word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined yearly rate for each word that has case or accent variants."""
    return spellings.spelling_trends(Archive(spark, data_dir).corpus(YEAR), YEAR)
