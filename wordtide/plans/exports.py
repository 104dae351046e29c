"""Jobs that export tables for use outside the index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.operators.corpus import Corpus
from wordtide.operators.ngrams import NGRAM_LEVELS
from wordtide.sources.store import Store
from wordtide.studies.phrases import build_ngram_year_table

YEAR_TOTALS = "year_totals"


def year_table(n: int) -> str:
    return f"yearly_ngrams_{n}"


def export_ngram_years(
    corpus: Corpus,
    year_col: str,
    output: Store,
    levels: Sequence[int] = NGRAM_LEVELS,
    min_uses: int = 10,
) -> DataFrame:
    """Export yearly counts of frequent n-grams, one table per level, and return their union.

    Yearly text and word totals are also written. A rerun atomically overwrites the whole export.
    """
    counts = build_ngram_year_table(corpus, year_col, levels, min_uses)
    tables = {year_table(n): counts.where(col("n") == n) for n in levels}
    with output.transaction():
        output.forget(*map(year_table, output.get("exported_levels", [])))
        output.replace({**tables, YEAR_TOTALS: corpus.lengths(year_col)})
        output.set("exported_levels", list(levels))
    return reduce(DataFrame.unionByName, map(output.read, tables))
