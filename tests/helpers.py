"""Helpers for building small test DataFrames and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from wordtide.functions.expressions import create_local_df
from wordtide.operators.text_corpus import TextCorpus
from wordtide.sources.store import Store


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_writing(table, after_writes=0):
    """Inject a failure just before ``table`` is written, and assert that the block raises it.

    The first ``after_writes`` writes to the table are allowed to succeed.
    """
    original_write, attempts = Store._write, []

    def write_or_fail(store, name, *args):
        if name == table:
            attempts.append(name)
            if len(attempts) > after_writes:
                raise SimulatedJobFailure
        return original_write(store, name, *args)

    with patch.object(Store, "_write", write_or_fail), pytest.raises(
        SimulatedJobFailure
    ):
        yield


def make_texts_df(spark, *texts, first_line=1):
    """Create a DataFrame from ``(filename, text)`` pairs, adding sequential line numbers."""
    rows = [(line_no, *text) for line_no, text in enumerate(texts, first_line)]
    return create_local_df(spark, rows, "line_no bigint, filename string, text string")


def make_corpus(spark, rows, fields="year bigint", **options):
    """Create a corpus from ``(text, *fields)`` rows, with filenames d0, d1 and so on."""
    named_rows = [(f"d{i}", *row) for i, row in enumerate(rows)]
    df = create_local_df(spark, named_rows, f"filename string, text string, {fields}")
    return TextCorpus.from_texts(df, df.drop("text"), **options)


def rows_of(frame, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return in_order((frame.select(*columns) if columns else frame).collect())


def in_order(rows):
    """Sort rows by their non-float values first, so rounding errors cannot reorder them."""

    def sort_key(row):
        non_floats = [
            repr(v) if isinstance(v, list) else v
            for v in row
            if not isinstance(v, float)
        ]
        floats = [value for value in row if isinstance(value, float)]
        return [
            (value is None, type(value).__name__, value) for value in non_floats
        ], floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def run_sql(folder, statement):
    """Run a DuckDB query on an archive's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def get_physical_plan(frame):
    """Return the formatted physical plan with expression IDs removed."""
    plan = frame._sc._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    return re.sub(r"#\d+L?", "", plan)


def list_table_files(store, table):
    return [
        file for folder in store.paths(table) for file in Path(folder).glob("*.parquet")
    ]


def corrupt_files(files):
    """Overwrite files with invalid data, so any job that reads them fails."""
    for file in files:
        file.write_bytes(b"made-up damage")
