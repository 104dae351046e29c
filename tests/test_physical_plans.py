"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from unittest.mock import Mock, patch

import pytest

from tests.helpers import get_physical_plan, rows_of, make_corpus
from wordtide.operators import blocks
from wordtide.operators.ngrams import ngram_counts
from wordtide.plans.layout import open_corpus
from wordtide.plans.shards import compute_shard_totals
from wordtide.queries import catalog, words
from wordtide.queries.archive import Archive
from wordtide.runtime import get_shared_folder
from wordtide.studies import networks


def get_shuffle_partitionings(df):
    return re.findall(
        r"Arguments: (\w+partitioning\(\w+|SinglePartition)", get_physical_plan(df)
    )


def test_ngram_counts_shuffle_texts_only_once(spark, archives):
    counts_df = ngram_counts(Archive(spark, archives["sample"]).documents())
    assert get_shuffle_partitionings(counts_df) == ["hashpartitioning(filename"]
    plan = get_physical_plan(counts_df)
    assert "partial_max_by(text" in plan
    assert "ReadSchema: struct<line_no:bigint,filename:string,text:string>" in plan
    assert "IsNotNull(text)" in plan


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_single_shard_totals_do_not_group_by_file(built):
    totals_df = compute_shard_totals(built)
    assert "input_file_name" not in get_physical_plan(totals_df)
    expected = zip(range(1, 7), (8, 8, 7, 5, 4, 3), (11, 9, 7, 5, 4, 3))
    assert rows_of(totals_df, "n", "ngram_rows", "uses") == list(expected)


def test_pagerank_never_broadcasts_ranks(spark):
    with patch.object(
        networks, "scratch_table", side_effect=networks.scratch_table
    ) as scratch_table_spy:
        ranks_df = networks.word_network_rank(make_corpus(spark, [("a b a", 2000)]))
    assert rows_of(ranks_df) == [
        ("a", 1, pytest.approx(0.5)),
        ("b", 1, pytest.approx(0.5)),
    ]
    assert scratch_table_spy.called
    assert not any(
        "Broadcast" in get_physical_plan(call.args[0])
        for call in scratch_table_spy.call_args_list
    )


def test_ngrams_are_concatenated_within_the_counting_batch(spark, built):
    counts_df = make_corpus(spark, [("é b é b", 2000), (None, 1)]).counts(
        [3, 1, 2], as_gram=True
    )
    assert "concat_ws" not in get_physical_plan(counts_df)
    shorter_ngrams = [(1, "b", 2), (1, "é", 2), (2, "b é", 1), (2, "é b", 2)]
    assert rows_of(counts_df) == [*shorter_ngrams, (3, "b é b", 1), (3, "é b é", 1)]
    stored_counts_df = open_corpus(built).counts([2], "filename", as_gram=True)
    assert rows_of(stored_counts_df.where("uses > 1")) == [("d1", 2, "The cat", 2)]
