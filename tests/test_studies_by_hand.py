"""Threshold and tie-breaking tests for the studies, using hand-computed results on tiny corpora."""

from datetime import date
from decimal import Decimal
from math import log, log2, sqrt

from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, rows_of, make_corpus, make_texts_df
from wordtide.functions.expressions import create_local_df
from wordtide.models.attribution import attribute_speakers
from wordtide.operators import sieve
from wordtide.operators.documents import tokenize_documents
from wordtide.studies import change, phrases, speech, words


def test_burst_requires_three_occurrences_in_two_documents_at_ten_times_base_rate(
    spark,
):
    def month_bucket(month):
        return date(2000, month, 1).toordinal() + 366

    # "x" is 16 of 160 tokens, so a month containing only "x" is at exactly ten times its base rate.
    texts_by_month = {
        1: ["x x", "x"],
        2: ["x", "x x"],
        4: ["x x x", "x x"],
        5: ["x x x"],
        6: ["x", "x"],
    }
    rows = [
        (text, month_bucket(month))
        for month, texts in texts_by_month.items()
        for text in texts
    ]
    bursts_df = change.word_bursts(
        make_corpus(spark, [*rows, ("y " * 144, month_bucket(9))]), "year"
    )
    assert rows_of(bursts_df) == [
        ("x", month_bucket(1), month_bucket(2), 2, 6, month_bucket(1)),
        ("x", month_bucket(4), month_bucket(4), 1, 5, month_bucket(4)),
    ]
    below_threshold_corpus = make_corpus(spark, [*rows, ("y " * 143, month_bucket(9))])
    assert change.word_bursts(below_threshold_corpus, "year").isEmpty()


def test_seasonal_profile_requires_24_occurrences_in_valid_months(spark):
    rows = [
        ("a " * 24 + "b " * 6, 1),
        ("b " * 10, 12),
        ("b " * 7, 2),
        ("b", 13),
        ("", 3),
    ]
    assert_same_rows(
        change.seasonal_profile(make_corpus(spark, rows), "year").collect(),
        [
            ("a", 1, 24, 800_000.0, 47 / 30),
            ("a", 2, 0, 0.0, 0.0),
            ("a", 12, 0, 0.0, 0.0),
        ],
    )


def test_distinctive_words_require_log_likelihood_of_10_83(spark):
    # Each group has 15 tokens, so 8 occurrences in one group score 16 ln 2 = 11.09 and 7 score 9.70.
    corpus = make_corpus(spark, [("a " * 8 + "b " * 7, 2000), ("c " * 15, None)])
    actual = words.distinctive_words(corpus, "year").collect()
    assert_same_rows(actual, [(2000, "a", 8, 0, 16 * log(2))])


def test_dispersion_and_diversity_include_null_group(spark):
    corpus = make_corpus(spark, [("a a b", 1), ("a b b", 1), ("a c", None)])
    assert_same_rows(
        words.word_dispersion(corpus, "year").collect(),
        [("a", 4, 3, 2, 0.0), ("b", 3, 2, 1, 0.25), ("c", 1, 1, 1, 0.75)],
    )
    assert_same_rows(
        words.lexical_diversity(corpus, "year").collect(),
        [(1, 6, 2, 0, 1e4 * 12 / 36, 1.0), (None, 2, 2, 2, 0.0, 1.0)],
    )


def test_attribution_tie_resolves_to_first_eligible_speaker(spark):
    # The rates 1, 0 and 1/2 occur five times each, so their standard deviation is sqrt(1/6).
    rows = (
        [("a", "Bo")] * 5 + [("b", "Ada")] * 5 + [("a b", "Abe")] * 4 + [("a b", None)]
    )
    actual = attribute_speakers(
        make_corpus(spark, rows, "speaker string"), "speaker"
    ).collect()
    assert_same_rows(actual, [("d14", "Ada", 0.5 / sqrt(1 / 6))])


def test_computes_speaker_profiles_and_vowel_shares(spark):
    rows = [("d1", "Ada", 20, "N"), ("d2", "Ada", 10, "N"), ("d3", None, 0, "N")]
    records_df = create_local_df(
        spark,
        [
            (filename, speaker, Decimal(seconds), area)
            for filename, speaker, seconds, area in rows
        ],
        "filename string, speaker string, duration decimal(9,4), area string",
    )
    texts_df = make_texts_df(
        spark, ("d1", "a cat, 3 hats"), ("d2", ""), ("d3", "uncounted")
    )
    transcriptions = {"d1": "AH0 {SP} AE1, T {LG}", "d2": "ae1", "d3": "AE1 IY1 AE3"}
    phonemes_df = make_texts_df(spark, *transcriptions.items())
    profiles = speech.compute_speaker_profiles(
        records_df, texts_df, phonemes_df
    ).collect()
    assert_same_rows(profiles, [("Ada", 2, 30.0, 3, 1, 4, 6.0, 1 / 3)])
    assert_same_rows(
        speech.compute_vowel_shares(records_df, phonemes_df, "area").collect(),
        [
            ("N", 0, "AH", 1, 1, 1.0),
            ("N", 1, "AE", 2, 1, 2 / 3),
            ("N", 1, "IY", 1, 0, 1 / 3),
        ],
    )


def test_vocabulary_coverage_breaks_ties_in_vocabulary_order(spark):
    documents_df = tokenize_documents(make_texts_df(spark, ("d1", "a c b a a")))
    assert rows_of(
        phrases.compute_vocabulary_coverage(documents_df, (1, 2), (1, 2))
    ) == [
        (1, 1, 5, 3, 0.6),
        (1, 2, 4, 1, 0.25),
        (2, 1, 5, 4, 0.8),
        (2, 2, 4, 2, 0.5),
    ]


def test_collocations_require_five_occurrences_but_are_scored_against_all_bigrams(
    spark,
):
    corpus = make_corpus(spark, [("a b", 1)] * 5 + [("a c", 1)] * 4 + [("d b", 1)])
    actual = phrases.collocations(corpus).collect()
    assert_same_rows(actual, [("a", "b", 5, 5, log2(5 * 10 / (9 * 6)), 10 / 15)])


def test_phrase_studies_are_exact_with_or_without_broadcast_joins(spark, either_join):
    corpus = make_corpus(
        spark, [("a b c", 2000), ("a b c", 2000), ("z a b d", 2001), ("y", None)]
    )
    levels = (2, 3)
    assert rows_of(phrases.top_ngrams(corpus, "year", (1, *levels), limit=1)) == [
        *(
            (2000, len(ngram.split()), 1, ngram, 2, 2)
            for ngram in ("a", "a b", "a b c")
        ),
        *(
            (2001, len(ngram.split()), 1, ngram, 1, 1)
            for ngram in ("a", "a b", "a b d")
        ),
        (None, 1, 1, "y", 1, 1),
    ]
    assert rows_of(phrases.phrase_completions(corpus, levels, min_uses=3, limit=1)) == [
        (2, "a", 1, "b", 3, 3, 1.0),
        (2, "b", 1, "c", 2, 3, 2 / 3),
        (3, "a b", 1, "c", 2, 3, 2 / 3),
    ]
    yearly_df = phrases.build_ngram_year_table(corpus, "year", levels, min_uses=2)
    assert rows_of(yearly_df, "gram", "uses") == [
        ("a b", 1),
        ("a b", 2),
        ("a b c", 2),
        ("b c", 2),
    ]
    growth_df = phrases.vocabulary_growth(corpus, "year", levels)
    assert rows_of(growth_df, "n", "grams_so_far") == [(2, 2), (2, 4), (3, 1), (3, 3)]


def test_overloaded_bloom_filter_still_prunes_most_rare_ngrams_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 8)
    common_text, rare_text = (
        " ".join(map(str, numbers)) for numbers in (range(100), range(100, 3000))
    )
    corpus = make_corpus(spark, [(common_text, 1), (common_text, 1), (rare_text, 1)])
    bigrams_df = corpus.totals(2, sieve=sieve.NgramBloomFilter()).where(col("uses") > 1)
    filtered_df = corpus.totals(
        3, sieve=sieve.NgramBloomFilter().refined(bigrams_df, 2)
    )
    assert filtered_df.where("uses = 2").count() == 98
    assert filtered_df.count() < 300 < corpus.totals(3).count()
