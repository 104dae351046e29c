"""Token, date, stem and JSON functions: known cases, and random input against plain Python."""

import json
import random
from datetime import date, datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests import brute_force
from wordtide.fields import TIME, Field
from wordtide.functions import json_values
from wordtide.functions.dates import BUCKETS, DAY, YEAR, parse_partial_date, time_bucket
from wordtide.functions.expressions import create_local_df, prefix_sums
from wordtide.functions.stems import DERIVATIONAL_SUFFIXES, DOUBLE_SUFFIXES, stem
from wordtide.functions.tokens import count_phrase, tokenize
from wordtide.operators.catalog import project_catalog

fast_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(function(col("text"))).collect()]


@pytest.mark.parametrize(
    ("mode", "text", "tokens"),
    [
        ("words", "Mr. Lee's dog cost $3.50.", "Mr. Lee's dog cost $3.50 ."),
        ("words", "don't O'Shea IT'S", "don ' t O'S hea IT'S"),
        ("words", "1,000 1.2.3 4th $", "1 , 000 1.2 . 3 4 th $"),
        ("words", "C# H# abc# etc. first.", "C# H # abc # etc. first ."),
        ("words", "Lee’s well-known a_b", "Lee ’ s well - known a _ b"),
        ("words", "a\tb\r\nc\u00a0d\u2028e", "a \t b c d e"),
        ("words", "café cafe\u0301 中文 ٣٤ 😀", "café cafe \u0301 中文 ٣٤ 😀"),
        ("phonemes", "HH AH0 L OW1", "HH AH0 L OW1"),
        ("phonemes", "{SP} K, T", "SP} K, T"),
        ("phonemes", "a--b ...", "a- b"),
        ("phonemes", "éa\u00a0ʃə😀😀", "éa ʃə😀"),
    ],
)
def test_tokenize_known_cases(spark, mode, text, tokens):
    assert apply_column_function(
        spark, lambda column: tokenize(column, mode), [text]
    ) == [tokens.split(" ")]


@fast_settings
@given(st.lists(st.text("aCxMrsStetc'.#$19٣é \t\n-", max_size=30), min_size=40))
def test_tokenize_plain_word_fast_path_matches_reference(spark, texts):
    assert apply_column_function(spark, tokenize, texts) == [
        brute_force.tokens_of(text) for text in texts
    ]


def test_tokenize_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="letters"):
        tokenize("text", "letters")


def test_count_phrase_counts_overlapping_matches_within_text_bounds(spark):
    def count_no_bigrams(text):
        return count_phrase(tokenize(text), [{"no", "No"}, {"no"}])

    assert apply_column_function(
        spark, count_no_bigrams, ["No no no", "no", "no, no", ""]
    ) == [2, 0, 0, 0]


def all_buckets(text):
    return array(*(time_bucket(parse_partial_date(text), bucket) for bucket in BUCKETS))


def test_time_buckets_known_cases(spark):
    expected = {
        "0001-01-01": [1, 367, 0, 0, 1, 1, 1, 0],
        "1582-10-10": [1582, 578088, 577724, 577730, 283, 10, 10, 40],
        "1970-01-01": [1970, 719529, 719159, 719162, 1, 1, 1, 0],
        "2000-02-29": [2000, 730517, 730177, 730178, 60, 2, 29, 8],
        "2000-12-31": [2000, 730821, 730478, 730484, 366, 12, 31, 52],
        "2000-02": [2000, 730517, None, None, None, 2, None, None],
        "1970": [1970, None, None, None, None, None, None, None],
        "2000-02-30": [2000, 730517, None, None, None, 2, 30, None],
        "111203-02-03": [111203, None, None, None, None, 2, 3, None],
        **dict.fromkeys(["", "c. 1900", "2000-02-29T10:00", None], [None] * 8),
    }
    assert apply_column_function(spark, all_buckets, expected) == list(
        expected.values()
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 10_001), st.integers(0, 13), st.integers(0, 32)),
        min_size=40,
    )
)
def test_time_buckets_match_reference(spark, date_parts):
    texts = ["-".join(map(str, parts)) for parts in date_parts]
    expected = [
        [brute_force.date_buckets(text).get(bucket.suffix) for bucket in BUCKETS]
        for text in texts
    ]
    assert apply_column_function(spark, all_buckets, texts) == expected


def test_time_buckets_support_dates_timestamps_and_integer_years(spark):
    df = spark.createDataFrame(
        [(date(1970, 1, 2), datetime(1970, 1, 2, 12), 1970)],
        "a date, b timestamp_ntz, c int",
    )
    fields = [
        Field(name, TIME, derived=(YEAR, DAY)) for name in ("a", "b", "c", "absent")
    ]
    assert project_catalog(df, fields).collect() == [
        (1970, 719163, 1970, 719163, 1970, None, None, None)
    ]


def test_stem_matches_porter_paper_examples(spark):
    pairs = """
        caresses caress ponies poni ties ti caress caress cats cat feed feed agreed agre
        plastered plaster bled bled motoring motor sing sing conflated conflat troubled troubl
        sized size hopping hop tanned tan falling fall hissing hiss fizzed fizz failing fail
        filing file happy happi sky sky relational relat conditional condit rational ration
        conformabli conform vietnamization vietnam sensibiliti sensibl triplicate triplic
        formative form hopeful hope goodness good revival reviv airliner airlin
        replacement replac adoption adopt homologous homolog bowdlerize bowdler probate probat
        rate rate cease ceas controll control roll roll generalizations gener oscillators oscil
        Tests test test's test Is is
    """.split()
    assert apply_column_function(spark, stem, pairs[::2]) == pairs[1::2]


def test_stem_is_null_unless_input_is_ascii_word(spark):
    words = ["12", "Mr.", "café", "TEST'S", "'s", "", "test\n", None]
    assert apply_column_function(spark, stem, words) == [None] * len(words)


def test_stem_matches_reference_on_random_words(spark):
    rng = random.Random(1)
    fragments = [
        *"aeybyllstwx",
        *DOUBLE_SUFFIXES,
        *DERIVATIONAL_SUFFIXES,
        "ed",
        "eed",
        "ing",
        "ion",
        "ement",
    ]
    words = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(8000)]
    assert apply_column_function(spark, stem, words) == [
        brute_force.stem_of(word) for word in words
    ]


json_text = st.text('a1:"\\[{é😀\n ', max_size=5)
json_value = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | json_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(json_text, inner, max_size=3),
    max_leaves=6,
)


def rewritten(line):
    return json_values.format_object(json_values.parse_object(line))


@fast_settings
@given(st.lists(st.dictionaries(json_text, json_value, max_size=4), min_size=10))
def test_json_objects_round_trip(spark, objects):
    lines = apply_column_function(spark, rewritten, map(json.dumps, objects))
    assert [json.loads(line) for line in lines] == objects


def test_mutated_json_is_accepted_iff_it_is_a_single_valid_object(spark):
    # The corruption is synthetic: random characters of a valid line are replaced or deleted.
    rng = random.Random(2)
    line = '{"filename":"k\\"1","a":[-1.5e3,{"b":null}],"c":"2:","d":10}'
    lines = []
    for _ in range(4000):
        characters = list(line)
        for position in rng.sample(range(17, len(line)), rng.randint(1, 2)):
            characters[position] = rng.choice([*'"\\{}[]:,01.e- ', ""])
        lines.append("".join(characters))
    accepted = apply_column_function(
        spark, lambda text: json_values.parse_object(text).isNotNull(), lines
    )
    assert dict(zip(lines, accepted)) == {
        line: brute_force.parse_line(line)[0] != "bad_json" for line in lines
    }


def test_prefix_sums_at_lengths_around_powers_of_two(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 1024, 1025)]
    df = create_local_df(
        spark, [(terms,) for terms in [*arrays, None]], "terms array<int>"
    )
    sums = [row[0] for row in df.select(prefix_sums(col("terms"))).collect()]
    assert sums == [*(list(accumulate(terms)) for terms in arrays), None]
