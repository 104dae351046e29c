"""Detection and repair of corruption in an index's derived tables."""

import shutil

import pytest

from tests.helpers import list_table_files, rows_of, corrupt_files, make_texts_df
from wordtide.plans import lexicon, maintenance, totals
from wordtide.plans.copies import repair_copies, verify_copies
from wordtide.plans.layout import (
    DOCUMENT_WORDS_TABLE,
    PERIOD_TOTALS,
    WORD_TOTALS,
    read_current,
)
from wordtide.tables import WORD_FORMS_TABLE, WORD_VARIANTS_TABLE


def damaged(findings_df):
    return {
        finding.table_name for finding in findings_df.collect() if not finding.agrees
    }


def test_repair_rebuilds_unreadable_duplicated_and_modified_tables(spark, index):
    maintenance.revise_documents(index, make_texts_df(spark, ("d1", "the hat hat")))
    totals.keep_totals(index, ["date_year"], ["author"])
    lexicon.index_lexicon(index)

    corrupt_files(list_table_files(index, DOCUMENT_WORDS_TABLE))
    for file in list_table_files(index, WORD_TOTALS):
        shutil.copy(file, file.with_name(f"again-{file.name}"))
    index.replace(
        {WORD_FORMS_TABLE: index.read(WORD_FORMS_TABLE).replace("hat", "hut")}
    )
    assert damaged(repair_copies(index)) == {
        DOCUMENT_WORDS_TABLE,
        WORD_TOTALS,
        WORD_FORMS_TABLE,
    }

    version = index.version
    findings_df = repair_copies(index.reopen())
    tables = [
        DOCUMENT_WORDS_TABLE,
        PERIOD_TOTALS,
        WORD_FORMS_TABLE,
        WORD_TOTALS,
        WORD_VARIANTS_TABLE,
    ]
    assert rows_of(findings_df, "table_name", "agrees") == [
        (table, True) for table in tables
    ]
    assert index.reopen().version == version
    assert rows_of(
        read_current(index, DOCUMENT_WORDS_TABLE).where("doc_id = 1"), "uses"
    ) == [(1,), (2,)]


def test_repair_does_not_overwrite_valid_table_from_corrupt_counts(index):
    index.replace({"ngrams_1": index.read("ngrams_1").where("doc_id != 2")})
    assert damaged(verify_copies(index)) == {DOCUMENT_WORDS_TABLE}
    with pytest.raises(ValueError, match="rebuild or salvage"):
        repair_copies(index.reopen())
    assert index.reopen().version == index.version
