"""Test the pipeline on a small corpus with one targeted case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.plain import collect_by_id, random_text
from wordtide.llm import queries
from wordtide.llm.pieces import decode_pieces

COLUMN_TYPES = dict(
    doc_id="int64", text="string", lang="string", n_chars="int64", _held="string"
)
BENCHMARK_ITEM = random_text("item", 30)

LONG_ROW = (1, random_text(1, 20_000), "xx")
DUPLICATE_ROW = (2, random_text(2, 80), "xx")
DUPLICATE_ID_ROW = (2, random_text(3, 80), None)
NULL_ID_ROW = (None, random_text(4, 80), "xx")
NULL_ID_DUPLICATE_ROW = (None, DUPLICATE_ROW[1], "xx")
CONTAMINATED_ROW = (3, f"{random_text(5, 50)} {BENCHMARK_ITEM}", "xx")
EMPTY_TEXT_ROW = (4, "", "xx")
NULL_TEXT_ROW = (5, None, None)
EDGE_CASE_ROWS = [
    LONG_ROW,
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    DUPLICATE_ID_ROW,
    NULL_ID_ROW,
    NULL_ID_DUPLICATE_ROW,
    CONTAMINATED_ROW,
    EMPTY_TEXT_ROW,
    NULL_TEXT_ROW,
]


def write_corpus(output_dir, rows):
    records = [
        dict(zip(COLUMN_TYPES, (*row, len(row[1] or ""), "mine"))) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(COLUMN_TYPES)),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    long_text = random_text(1, 20_000)
    clean_text = random_text(2, 80)
    pii_prefix = random_text(3, 40)
    # The email address is synthetic.
    rows = [
        *[(1, long_text, "xx")] * 2,
        (2, f"{long_text} and more", "xx"),
        (3, clean_text, None),
        (4, f"{pii_prefix} jo@example.org", "xx"),
        (5, f"{random_text(4, 50)} {BENCHMARK_ITEM}", "xx"),
        (6, "1234 5678", "xx"),
        (7, "", "xx"),
        (None, None, None),
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert result.columns == [*COLUMN_TYPES, "piece_ids", "n_pieces", "round_trip"]
    decoded = decode_pieces(
        result.drop("text"), queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert collect_by_id(decoded, "doc_id", "text", "n_chars", "_held") == [
        (doc_id, text, len(text), "mine")
        for doc_id, text in [
            (1, long_text),
            (3, clean_text),
            (4, f"{pii_prefix} [EMAIL]"),
        ]
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [EMPTY_TEXT_ROW, NULL_TEXT_ROW]),
        ("near_dedup", [DUPLICATE_ROW, NULL_ID_DUPLICATE_ROW, NULL_TEXT_ROW]),
        ("decontamination", [CONTAMINATED_ROW]),
        ("pii", []),
    ],
)
def test_single_stage_drops_only_expected_edge_case_rows(
    spark, tmp_path, name, dropped
):
    data_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    docs = queries.read_table(spark, data_dir)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS) - Counter(
        dropped
    )
    assert {row["_held"] for row in rows} == {"mine"}


def test_encode_stage_handles_all_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    docs = queries.read_table(spark, data_dir).withColumnRenamed("_held", "piece_ids")
    rows = corpus_pipeline.encode(spark, docs, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row.round_trip and bool(row.piece_ids) == bool(row.text) for row in rows)
    assert len({tuple(row.piece_ids) for row in rows if row[:3] == DUPLICATE_ROW}) == 1


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


def test_language_and_pii_stages_pass_through_corpus_without_labels_or_n_chars(
    spark, tmp_path
):
    data_dir = write_corpus(tmp_path, [DUPLICATE_ID_ROW, NULL_TEXT_ROW])
    docs = queries.read_table(spark, data_dir).drop("n_chars")
    for stage in (corpus_pipeline.filter_language, corpus_pipeline.mask):
        assert stage(spark, docs, data_dir).collect() == docs.collect()
