"""Tests for positional phrase search, checked against a brute-force scan of the texts."""

import random
import shutil
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.helpers import (
    assert_same_rows,
    list_table_files,
    in_order,
    get_physical_plan,
    rows_of,
    corrupt_files,
    make_texts_df,
)
from tests.small_index import violations
from wordtide.functions.expressions import create_local_df
from wordtide.operators.documents import tokenize_documents
from wordtide.operators.positions import postings, postings_to_sequences
from wordtide.plans import maintenance, word_list
from wordtide.plans.copies import verify_copies
from wordtide.plans.documents import reconstruct_tokens
from wordtide.plans.encoding import append_counts
from wordtide.plans.index import Collection, append_documents, build_index
from wordtide.plans.layout import (
    DOCUMENT_POSITIONS_TABLE,
    POSITIONS,
    IndexSettings,
    open_corpus,
)
from wordtide.plans.levels import change_levels
from wordtide.plans.searches import locate_phrases, phrase_collocates, quote_phrases
from wordtide.sources.store import Store

RNG = random.Random(0)
TEXTS = {
    f"d{n}": " ".join(RNG.choices("aaaabbbc", k=RNG.randrange(60))) for n in range(30)
}
TEXTS |= {"chant": "a " * 50_000 + "b", "gap": "a rare b"}
PHRASES = {" ".join(RNG.choices("aabbc", k=RNG.randint(3, 9))) for _ in range(40)}
PHRASES |= {"c", " b  c ", "a b", "a rare b", "a " * 40 + "b", TEXTS["d3"]}


def source(spark, texts):
    texts_df = make_texts_df(spark, *texts.items())
    return Collection.from_tables(texts_df, texts_df.drop("text"), [])


def brute_force_phrase_matches(texts, phrases):
    tokens_by_file = {name: text.split() for name, text in texts.items()}
    return in_order(
        (phrase, name, start + 1, len(phrase_tokens))
        for phrase in phrases
        for phrase_tokens in [phrase.split()]
        for name, tokens in tokens_by_file.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase_tokens)] == phrase_tokens
    )


def column(spark, name, values):
    return create_local_df(spark, [(value,) for value in values], f"{name} string")


def collect_phrase_matches(index, phrases):
    return rows_of(
        locate_phrases(index.reopen(), column(index.spark, "phrase", phrases), index)
    )


def collect_restored_tokens(index, filenames):
    tokens_df = reconstruct_tokens(
        index.reopen(), column(index.spark, "filename", filenames)
    )
    return dict(rows_of(tokens_df, "filename", "tokens"))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Build a positional index whose vocabulary size limit excludes the word "rare"."""
    store = Store(spark, str(tmp_path_factory.mktemp("placed") / "index"))
    settings = IndexSettings(levels=(1,), max_words=3, positions=True)
    build_index(store, source(spark, TEXTS), settings)
    return store


@pytest.fixture
def placed(spark, original, tmp_path):
    return Store(spark, shutil.copytree(original.folder, str(tmp_path / "placed")))


def test_positions_are_delta_encoded(spark):
    documents = create_local_df(
        spark, [(1, [7, None, 8, 7, 7])], "doc_id long, tokens array<long>"
    )
    assert rows_of(postings(documents)) == [(1, 7, [1, 3, 1]), (1, 8, [3])]


def test_phrase_search_matches_brute_force_for_any_length(placed, either_join):
    queries = [*PHRASES, "a b", None, "", " ", "A"]
    assert collect_phrase_matches(placed, queries) == brute_force_phrase_matches(
        TEXTS, PHRASES - {"a rare b"}
    )
    assert rows_of(placed.read("report_impossible_phrases")) == [
        ("", "no_tokens"),
        (" ", "no_tokens"),
        ("A", "unknown_word"),
        ("a rare b", "unknown_word"),
    ]


def test_postings_round_trip_up_to_last_in_vocabulary_token(spark):
    rows = [
        (1, [None, 7, None, None, 8, 7]),
        (2, [9]),
        (3, [8, None]),
        (4, [None]),
        (5, []),
    ]
    documents = create_local_df(spark, rows, "doc_id long, tokens array<long>")
    assert rows_of(postings_to_sequences(postings(documents))) == [*rows[:2], (3, [8])]


def test_reconstruct_tokens_does_not_read_word_sorted_tables(placed):
    corrupt_files(
        list_table_files(placed, POSITIONS) + list_table_files(placed, "ngrams_1")
    )
    expected = {"gap": ["a", None, "b"], "chant": TEXTS["chant"].split()}
    assert (
        collect_restored_tokens(placed, ["gap", "gap", "chant", "unknown", None])
        == expected
    )


def test_quotations_and_collocates_match_brute_force(
    spark, original, store, either_join
):
    phrases = ["b", "a c", "c c c c c c c c", "a " * 40 + "b"]
    queries_df = column(spark, "phrase", [*phrases, "b", "rare", "", None])
    doc_tokens = {
        name: text.replace("rare", "[?]").split() for name, text in TEXTS.items()
    }
    expected_quotes = []
    cooccurrences = defaultdict(list)
    for phrase, name, pos, n in brute_force_phrase_matches(TEXTS, phrases):
        context = doc_tokens[name][: pos - 1][-2:], doc_tokens[name][pos - 1 + n :][:2]
        expected_quotes.append((phrase, name, pos, n, *map(" ".join, context)))
        for offset, word in enumerate(context[0] + context[1]):
            if word != "[?]":
                cooccurrences[phrase, word].append((name, offset < len(context[0])))
    assert ("b", "gap", 3, 1, "a [?]", "") in expected_quotes
    assert (
        rows_of(quote_phrases(original, queries_df, store, width=2)) == expected_quotes
    )

    word_counts = Counter(
        word for tokens in doc_tokens.values() for word in tokens if word != "[?]"
    )
    context_sizes = Counter(
        phrase for (phrase, _), hits in cooccurrences.items() for _ in hits
    )
    expected = [
        (
            phrase,
            word,
            len(hits),
            sum(before for _, before in hits),
            len(dict(hits)),
            lift,
        )
        for (phrase, word), hits in cooccurrences.items()
        for lift in [
            len(hits) / context_sizes[phrase] * word_counts.total() / word_counts[word]
        ]
        if len(hits) >= 2
    ]
    collocates_df = phrase_collocates(original, queries_df, store, width=2, min_uses=2)
    assert_same_rows(collocates_df.collect(), expected)


def test_dropped_and_readded_level_matches_full_recount(spark, placed):
    texts = TEXTS | {"d1": "c a b rare a b c"}
    change_levels(placed, [1, 2])
    maintenance.revise_documents(placed, make_texts_df(spark, ("d1", texts["d1"])))
    unigram_paths = placed.paths("ngrams_1")
    change_levels(placed, [1])
    assert not placed.has("ngrams_2")
    change_levels(placed, [1, 2, 7])
    version = placed.version
    change_levels(placed, [7, 2, 1, 1])
    assert (placed.version, placed.paths("ngrams_1")) == (version, unigram_paths)

    expected_counts = Counter(
        (name, n, *ngram, *[None] * (7 - n))
        for name, text in texts.items()
        for n in (2, 7)
        for ngram in zip(*(text.split()[shift:] for shift in range(n)))
        if "rare" not in ngram
    )
    counts = open_corpus(placed.reopen()).counts([2, 7], "filename")
    assert rows_of(counts) == in_order(
        (*key, count) for key, count in expected_counts.items()
    )
    assert not violations(placed)


def test_change_levels_rejects_incomplete_positions(placed):
    placed.replace(
        {
            DOCUMENT_POSITIONS_TABLE: placed.read(DOCUMENT_POSITIONS_TABLE).where(
                "w1 != 3"
            )
        }
    )
    with pytest.raises(ValueError, match="do not fit"):
        change_levels(placed, [1, 2])
    with pytest.raises(ValueError, match="Level 1 must stay"):
        change_levels(placed, [2])
    assert IndexSettings.of(placed.reopen()).levels == (1,)


def test_positional_operations_raise_on_index_without_positions(index):
    with pytest.raises(ValueError, match="keeps no positions"):
        change_levels(index, [1, 7])
    with pytest.raises(ValueError, match="keeps no positions"):
        collect_phrase_matches(index, ["cat"])
    with pytest.raises(ValueError, match="rebuild"):
        IndexSettings(positions=True).apply_to(index)


def test_writing_positions_reuses_counts_shuffle(spark, store):
    IndexSettings(levels=(1, 2), positions=True).apply_to(store)
    documents = tokenize_documents(make_texts_df(spark, ("d1", "a b a")), "line_no")
    word_list.build_word_list(store, documents)
    with patch.object(store, "_write", wraps=store._write) as write_spy:
        append_counts(store, documents.withColumnRenamed("line_no", "doc_id"))
    [positions_df] = [
        call.args[1] for call in write_spy.call_args_list if call.args[0] == POSITIONS
    ]
    assert "Exchange" not in get_physical_plan(positions_df)
    assert rows_of(store.read(POSITIONS)) == [(1, 1, [1, 2]), (1, 2, [2])]


def test_document_is_reconstructed_across_partitions_without_lambdas(spark):
    rows = [(1, 7, [2, 4]), (2**40, 9, [1]), (1, 8, [5]), (1, 0, [1, 7])]
    postings_df = create_local_df(
        spark, rows, "doc_id long, w1 long, gaps array<int>"
    ).repartition(4)
    documents = postings_to_sequences(postings_df)
    assert rows_of(documents) == [(1, [0, 7, None, None, 8, 7, None, 0]), (2**40, [9])]
    assert "lambdafunction" not in get_physical_plan(documents)
