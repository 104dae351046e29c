"""Tests for token counting against the tokenizers library, and for subword sampling."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_table_rows,
)
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries
from wordtide.llm.pieces import PieceModel, decode_pieces, encode_pieces
from wordtide.llm.token_counts import TokenCounter, count_tokens

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "'s", "aa", "▁", "<|endoftext|>", "Σ", "7"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
)
LONG_TEXTS = [
    random_text(0, 30_000),
    random_text(1, 1000).replace(" ", ""),
    "a" * 5001,
    " " * 700,
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def counters(request):
    path = queries.get_tokenizer_path(request.param)
    tokenizer = Tokenizer.from_file(path)

    def expected_counts(texts):
        return [
            len(tokenizer.encode(text or "", add_special_tokens=False))
            for text in texts
        ]

    return path, TokenCounter(path), expected_counts


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def models(model_file):
    return PieceModel(model_file, alpha=0.1), SentencePieceProcessor(
        model_file=model_file
    )


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_token_counter_matches_tokenizers_library(counters, texts):
    _, counter, expected_counts = counters
    assert counter.count(pa.array(texts)).to_pylist() == expected_counts(texts)


def test_counts_edge_case_and_long_texts_without_truncation(spark, counters):
    path, _, expected_counts = counters
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    assert collect_by_id(
        count_tokens(documents(spark, texts), path), "n_tokens"
    ) == expected_counts(texts)


def test_token_counts_query_matches_tokenizers_library(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    texts = [row["text"] for row in read_table_rows(corpus_dir)]
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert collect_by_id(
        queries.token_counts(spark, corpus_dir), "n_bytes", "n_tokens", "over_limit"
    ) == [
        (len(text.encode()), count, count > 2048) for text, count in zip(texts, counts)
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_sampled_pieces_decode_to_original_text(models, texts):
    model, processor = models
    ids, offsets = model.sample(pa.array(texts), np.arange(len(texts)))
    assert model.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]
    assert [
        processor.decode(row_ids.tolist()) or ""
        for row_ids in np.split(ids, offsets[1:-1])
    ] == texts


def test_segmentations_are_sampled_in_proportion_to_weight(models):
    model, processor = models

    def iter_segmentations(text):
        if not text:
            yield ()
        for size in range(1, len(text) + 1):
            if (piece_id := processor.piece_to_id(text[:size])) != processor.unk_id():
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in iter_segmentations(text[size:])
                )

    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum())
        for ids in iter_segmentations("▁to▁them")
    }
    num_samples = 40_000
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, num_samples)
    ids, offsets = model.sample(pa.array(["to them"] * num_samples), seeds)
    observed = Counter(
        tuple(row_ids.tolist()) for row_ids in np.split(ids, offsets[1:-1])
    )
    assert observed.keys() == weights.keys()
    for segmentation, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 5 * math.sqrt(expected)


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    encoded_df = encode_pieces(documents(spark, texts), model_file).drop("text")
    decoded = collect_by_id(decode_pieces(encoded_df, model_file), "text", "round_trip")
    assert decoded == [(text or "", True) for text in texts]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_file):
    docs_df = documents(spark, [random_text(0, 300)] * 4 + [random_text(1, 50)])
    baseline = collect_by_id(
        encode_pieces(docs_df.coalesce(1), model_file), "piece_ids"
    )
    assert (
        collect_by_id(encode_pieces(docs_df.repartition(5), model_file), "piece_ids")
        == baseline
    )
    assert (
        collect_by_id(encode_pieces(docs_df, model_file, seed=1), "piece_ids")[0]
        != baseline[0]
    )
    assert len(set(map(tuple, baseline))) == 5


def test_decode_skips_null_special_and_out_of_range_ids(spark, model_file, models):
    hello_id, invalid_utf8_id = (
        models[1].piece_to_id(piece) for piece in ("▁Hello", "<0xFF>")
    )
    id_lists = [None, [], [1, hello_id, None, 2, -4, 10**6], [invalid_utf8_id]]
    encoded_df = create_local_df(
        spark, enumerate(id_lists), "doc_id bigint, piece_ids array<int>"
    )
    assert collect_by_id(decode_pieces(encoded_df, model_file), "text") == [
        "",
        "",
        "Hello",
        "�",
    ]
