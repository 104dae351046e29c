"""Contract tests for all operators: empty input, duplicate rows, nulls and column name conflicts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import rows_of
from tests.llm.plain import random_text
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries
from wordtide.llm.decontamination import find_benchmark_items
from wordtide.llm.language import LanguageModel, identify_language
from wordtide.llm.pieces import encode_pieces
from wordtide.llm.pii import find_personal_data
from wordtide.llm.quality import judge_quality
from wordtide.llm.simhash import near_duplicate_groups
from wordtide.llm.substring_dedup import remove_repeated_words
from wordtide.llm.suffix_dedup import remove_repeated_bytes
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.url_filter import filter_urls

OPERATORS = {
    "personal data": find_personal_data,
    "repeated bytes": remove_repeated_bytes,
    "urls": lambda docs: filter_urls(docs, queries.URL_RULES, "text", "text"),
    "near duplicates": near_duplicate_groups,
    "pieces": lambda docs: encode_pieces(
        docs, queries.get_tokenizer_path(queries.PIECE_MODEL)
    ),
    "tokens": lambda docs: count_tokens(
        docs, queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    ),
    "benchmark": lambda docs: find_benchmark_items(
        docs, docs.withColumn("item_id", lit("a"))
    ),
    "quality": judge_quality,
    "repeated words": remove_repeated_words,
    "language": lambda docs: identify_language(docs, LanguageModel.fit(docs)),
}
CONFLICTING_COLUMNS = """
    _held _salt _key0 key count start end row root fingerprint component_id n_words N_BYTES kept
    removed_spans pii_spans host path rule verdict trust piece_ids n_tokens quoted_items score a.b
""".split()


@pytest.fixture(scope="module")
def checks(spark):
    """Run the operator checks concurrently, since each spends most of its time waiting."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check, spark, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(checks, name):
    checks[name].result()


def check(spark, operator):
    # The last text is deliberately invalid UTF-8.
    duplicate_row = (1, random_text(0, 100).encode(), "en")
    rows = [
        duplicate_row,
        duplicate_row,
        (1, b"", None),
        (None, None, None),
        (2, b"http://a.net/ \xff\xfe", "fr"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text binary, lang string")
    docs = docs.withColumn("text", col("text").cast("string"))

    baseline_df = operator(docs).drop("text", "kept")
    expected = list(map(repr, baseline_df.collect()))
    assert (len(expected), len(set(expected))) == (5, 4)

    conflict_df = operator(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    assert sorted(
        map(repr, conflict_df.select(*baseline_df.columns).collect())
    ) == sorted(expected)
    if operator is not near_duplicate_groups:
        assert set(rows_of(conflict_df, "_held", "_salt", "_key0", "key", "`a.b`")) == {
            ("mine",) * 5
        }

    empty_df = operator(docs.limit(0)).drop("text", "kept")
    assert (empty_df.dtypes, empty_df.count()) == (baseline_df.dtypes, 0)
