"""Tests for ranking, lookup joins, vocabularies, n-gram counts and category dictionaries."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    expr,
    lit,
    parse_json,
    sequence,
    spark_partition_id,
    struct,
    transform,
)

from tests.brute_force import count_ngrams
from tests.helpers import in_order, get_physical_plan, rows_of, make_texts_df
from wordtide.fields import Field
from wordtide.functions.expressions import create_local_df
from wordtide.operators import categories
from wordtide.operators.documents import tokenize_documents
from wordtide.operators.lookup import BROADCAST_SETTING, fits_broadcast, lookup
from wordtide.operators.ngrams import NGRAM_LEVELS, ngram_counts, ngrams
from wordtide.operators.ranking import add_row_numbers
from wordtide.operators.vocabulary import (
    build_vocabulary,
    encode_tokens,
    update_vocabulary,
    word_counts,
)

TEXTS = [
    ("d1", "The cat sat. The cat ran."),
    ("d2", "the cat's hat"),
    ("d3", ""),
    ("d4", "cat"),
]
WORD_LIST = [
    *((1, "cat", 3), (2, "The", 2), (3, ".", 2), (4, "the", 1)),
    *((5, "sat", 1), (6, "ran", 1), (7, "hat", 1), (8, "cat's", 1)),
]


@pytest.fixture
def documents(spark):
    return tokenize_documents(make_texts_df(spark, *TEXTS))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small DataFrames keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_contiguous_across_partitions_and_restart_per_group(spark):
    rows = [
        ("abc"[value % 7 // 3], value)
        for value in random.Random(3).sample(range(9999), 500)
    ]
    df = create_local_df(spark, rows, "field string, value bigint").repartition(5)

    numbered_df = add_row_numbers(df, [desc("value")], "id")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 4
    descending = sorted((value for _, value in rows), reverse=True)
    assert rows_of(numbered_df, "id", "value") == list(enumerate(descending, 1))

    expected = [
        (*row, sum(row[0] == other[0] and other <= row for other in rows))
        for row in rows
    ]
    assert rows_of(add_row_numbers(df, ["value"], "id", within="field")) == in_order(
        expected
    )


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_join, how, null_matches):
    keys = (
        ["hot"] * 300
        + [None] * 100
        + ["lost"] * 50
        + [str(number) for number in range(40)]
    )
    df = create_local_df(spark, enumerate(keys), "id bigint, key string")
    pairs = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("unused", 5)]
    lookup_df = create_local_df(spark, pairs, "key string, value bigint")

    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_matches else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert rows_of(
        lookup(df, lookup_df, "key", how, null_matches=null_matches)
    ) == rows_of(expected_df)


def test_lookup_preserves_columns_of_any_name_and_type(spark, either_join):
    names = ["_salt", "_hash", "_salts", "_key0", "__SALT"]
    extra_columns = dict.fromkeys(names, lit("mine"))
    extra_columns["nested"] = struct(create_map(lit("a"), lit(1)))
    extra_columns["loose"] = parse_json(lit("[1]"))
    df = spark.range(40).select((col("id") % 2).alias("key")).withColumns(extra_columns)
    joined_df = lookup(df, spark.range(1).toDF("key"), "key")
    assert joined_df.columns == df.columns
    assert rows_of(joined_df, "key", *names) == [(0, *["mine"] * len(names))] * 20


@pytest.mark.usefixtures("many_partitions")
def test_lookup_spreads_skewed_key_across_partitions(spark, either_join):
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id)")
    )
    joined_df = lookup(skewed_df, spark.range(30_000).toDF("key"), "key")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        either_join == "salted"
    )
    partition_sizes = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 5_000


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    spark.conf.set(BROADCAST_SETTING, "1000")
    try:
        assert fits_broadcast(create_local_df(spark, [("short",)] * 10, "word string"))
        assert not fits_broadcast(create_local_df(spark, [("é" * 500,)], "word string"))
        assert not fits_broadcast(
            create_local_df(spark, [(["x"] * 500,)], "words array<string>")
        )
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_vocabulary_is_ranked_by_count_then_word_descending(documents):
    assert rows_of(build_vocabulary(word_counts(documents))) == WORD_LIST
    assert (
        rows_of(build_vocabulary(word_counts(documents), max_words=3)) == WORD_LIST[:3]
    )


@pytest.mark.parametrize(
    ("max_words", "added"), [(9, ["dog"]), (20, ["dog", "elk", "ant"])]
)
def test_vocabulary_update_preserves_ids_and_respects_max_words(
    spark, max_words, added
):
    vocabulary_df = create_local_df(
        spark, WORD_LIST, "word_id bigint, word string, uses bigint"
    )
    counts = {"dog": 5, "cat": 1, "ant": 1, "elk": 1}
    counts_df = create_local_df(spark, counts.items(), "word string, uses bigint")
    words = [word for _, word, _ in WORD_LIST] + added
    expected = [
        (word_id, word, counts.get(word, 0)) for word_id, word in enumerate(words, 1)
    ]
    assert rows_of(update_vocabulary(vocabulary_df, counts_df, max_words)) == expected
    assert (
        rows_of(update_vocabulary(vocabulary_df, counts_df, max_words=8)) == WORD_LIST
    )


def test_ngrams_do_not_span_out_of_vocabulary_words(documents, either_join):
    vocabulary_df = build_vocabulary(word_counts(documents), max_words=3)
    encoded_df = encode_tokens(documents, vocabulary_df, "filename")
    assert rows_of(encoded_df) == [
        ("d1", [2, 1, None, 3, 2, 1, None, 3]),
        ("d2", [None, None, None]),
        ("d3", []),
        ("d4", [1]),
    ]
    assert rows_of(ngram_counts(encoded_df, [2])) == [
        ("d1", 2, 2, 1, 2),
        ("d1", 2, 3, 2, 1),
    ]


token_lists = st.none() | st.lists(
    st.sampled_from(["a", "a", "a", "b", "é", None]), max_size=25
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(token_lists, max_size=8), st.sampled_from(NGRAM_LEVELS))
def test_ngrams_and_counts_match_python_reference(spark, texts, n):
    df = create_local_df(spark, enumerate(texts), "id bigint, tokens array<string>")
    expected = [
        (doc_id, level, *ngram, *[None] * (6 - level), count)
        for doc_id, tokens in enumerate(texts)
        for level in NGRAM_LEVELS
        for ngram, count in count_ngrams(tokens or [], level).items()
    ]
    assert rows_of(ngram_counts(df)) == in_order(expected)
    expected_ngrams = {
        (row[0], *row[2 : 2 + n]): row[-1] for row in expected if row[1] == n
    }
    assert Counter(rows_of(ngrams(df, n))) == expected_ngrams


def test_long_document_is_counted_without_truncation(spark):
    length = 300_000
    tokens = transform(
        sequence(lit(1), lit(length)), lambda position: position % 100_000
    )
    counts_df = ngram_counts(spark.range(1).select(tokens.alias("tokens")))
    totals_df = counts_df.groupBy("n").agg(F.count("*"), F.sum("uses"))
    assert rows_of(totals_df) == [(n, 100_000, length - n + 1) for n in NGRAM_LEVELS]


def test_category_ids_are_stable_across_updates_and_decode_to_labels(
    spark, either_join
):
    author = Field("author")

    def make_records_df(*authors):
        return create_local_df(
            spark, enumerate(authors), "doc_id bigint, author string"
        )

    old_dictionary_df = categories.build_category_dictionary(
        categories.category_counts(make_records_df("Bo", None, "Ada", "Ada"), [author])
    )
    assert rows_of(old_dictionary_df, "value_id", "field_value") == [
        (1, "Ada"),
        (2, "Bo"),
        (3, None),
    ]

    records_df = make_records_df("Cy", "Cy", "Cy", "", None, "Bo")
    new_dictionary_df = categories.update_category_dictionary(
        old_dictionary_df, categories.category_counts(records_df, [author])
    )
    expected = [(1, "Ada", 0), (2, "Bo", 1), (3, None, 1), (4, "Cy", 3), (5, "", 1)]
    assert rows_of(new_dictionary_df, "value_id", "field_value", "uses") == expected

    encoded_df = categories.encode_catalog(records_df, [author], new_dictionary_df)
    assert encoded_df.columns == ["doc_id", "author__id"]
    decoded_df = categories.decode_category(encoded_df, author, new_dictionary_df)
    assert rows_of(decoded_df, "doc_id", "author") == rows_of(records_df)
