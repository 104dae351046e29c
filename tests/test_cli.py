"""End-to-end CLI tests, from raw input files to query results."""

import json
import shlex
from datetime import datetime

import pytest

from tests.helpers import rows_of, make_texts_df
from tests.small_index import FIELD_DESCRIPTIONS, RECORDS, TEXTS, write_lines
from wordtide.cli import main
from wordtide.functions.expressions import create_local_df
from wordtide.sources.store import Store


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the directory containing the input files."""
    write_lines(tmp_path / "texts", TEXTS)
    write_lines(tmp_path / "catalog", RECORDS)
    write_lines(tmp_path / "fields", [json.dumps(FIELD_DESCRIPTIONS)])

    def run_command(command):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == 0
        )

    return run_command


def test_build_enrich_and_search(spark, run, tmp_path, capsys):
    write_lines(tmp_path / "authors", ["\ufeffauthor\tcountry\r", "Ada\tUK\r"])
    write_lines(tmp_path / "tags", ["filename\ttag", "d1\tlive", "d2\tlive"])
    run("build @index --texts @texts --catalog @catalog --fields @fields --levels 1 2")
    run("tsv-to-json @authors @authors.json --crlf")
    run("supplement @index authors @authors.json --json author")
    run("add-tags @index @tags")
    run(
        "trend @index 'the cats' --by country date_year --collation stem --where tag live rerun "
        "--between date_year 1900 2100 --smooth 30 --output @rates"
    )
    rates_df = spark.read.parquet(f"{tmp_path}/rates")
    mean_rate = pytest.approx((1e6 / 3 + 250_000) / 2)
    expected = [("UK", 1970, 1, mean_rate), ("UK", 2000, 2, mean_rate)]
    assert rows_of(rates_df, "country", "date_year", "hits", "smoothed") == expected

    run("export-years @index date_year @export")
    run("show @export")
    run("show @index report_uncatalogued_texts")
    run("study @index wildcard_search '* cat'")
    stdout = capsys.readouterr().out
    assert "year_totals" in stdout and "|d4" in stdout and "|The cat|2" in stdout


def test_lookups_in_index_with_positions_totals_and_hidden_keys(spark, run, tmp_path):
    def run_and_collect(command, *columns):
        run(f"{command} --output @{command.split()[0]}.parquet")
        return rows_of(
            spark.read.parquet(f"{tmp_path}/{command.split()[0]}.parquet"), *columns
        )

    author_field = {**FIELD_DESCRIPTIONS[1], "collation": "UNICODE_CI_AI_RTRIM"}
    write_lines(
        tmp_path / "fields", [json.dumps([FIELD_DESCRIPTIONS[0], author_field])]
    )
    write_lines(tmp_path / "asked", ["d1", "cat sat. The cat ran.", "The cat", "cut"])
    run(
        "build @index --texts @texts --catalog @catalog --fields @fields --levels 1 --positions"
    )
    run("load-sparse @index --catalog @catalog --fields @fields")
    for command in (
        "index-words @index",
        "keep-totals @index date_year",
        "retire-words @index 2",
    ):
        run(command)

    assert ("cat", "Ada") in run_and_collect(
        "look-up @index @asked --show author", "word", "author"
    )
    assert run_and_collect("locate @index @asked @out", "phrase", "pos") == [
        ("The cat", 1),
        ("The cat", 5),
    ]
    assert run_and_collect("suggest @index @asked @out", "term", "word") == [
        ("cut", "cat")
    ]
    assert run_and_collect("hidden @index price", "doc_id") == [(1,)]
    assert run_and_collect(
        "trend @index cat --by date_year --where author ADA", "nwords"
    ) == [(0,), (4,)]
    assert run_and_collect("show @index word_totals", "bucket", "uses") == [
        (2000, 2),
        (2000, 2),
    ]

    [(tokens,)] = run_and_collect("restore @index @asked", "tokens")
    assert tokens == ["The", "cat", None, None, "The", "cat"]
    assert run_and_collect("quote @index @asked @out --width 3", "left_context") == [
        ("",),
        ("cat [?] [?]",),
    ]
    collocates = run_and_collect(
        "collocates @index @asked @out --width 3 --min-uses 1", "word", "uses_before"
    )
    assert collocates == [("The", 0), ("cat", 1)]
    run("change-levels @index 1 2")
    assert rows_of(Store(spark, f"{tmp_path}/index").read("ngrams_2"), "uses") == [(2,)]
    assert run_and_collect("verify-copies @index --repair", "agrees") == [(True,)] * 7


def test_builds_index_from_exchange_files(spark, run, tmp_path):
    run("count-words @work --texts @texts --levels 1")
    run("assign-ids @work --catalog @catalog")
    run("encode @work --texts @texts")
    work_store = Store(spark, f"{tmp_path}/work")
    [words_path], [registry_path], [shards_path] = map(
        work_store.paths, ("words", "id_registry", "ngrams_1")
    )

    run(f"import-ids @index --registry {registry_path}")
    run(f"load-counts @index --word-list {words_path} --shards {shards_path}")
    write_lines(tmp_path / "revised", ["d2\tcat hat"])
    run("revise @index --texts @revised")
    write_lines(tmp_path / "closed", ["d3"])
    run("withdraw @index @closed")
    make_texts_df(spark, ("d3", "hat"), ("d5", "cat")).write.parquet(
        f"{tmp_path}/deliveries"
    )
    run("load-metadata @index --catalog @catalog --fields @fields")
    run("load-metadata @index --catalog @catalog")
    run("ingest @index @deliveries")
    for command in ("stem @index", "backfill @index --texts @texts", "compact @index"):
        run(command)
    run("verify @index --output @rules")
    run("trend @index cat --by date_year --output @rates")

    rates = rows_of(spark.read.parquet(f"{tmp_path}/rates"), "date_year", "per_million")
    assert rates == [(1970, 500_000.0), (2000, 250_000.0), (None, 1e6)]
    assert spark.read.parquet(f"{tmp_path}/rules").where("violations > 0").isEmpty()


def test_follow_commands_stream_from_shared_input_directory(spark, run, tmp_path):
    schema = (
        "line_no long, filename string, text string, date string, sent_at timestamp_ntz"
    )
    row = (1, "d1", "cat dog", "1999", datetime(2024, 3, 1))
    create_local_df(spark, [row], schema).write.parquet(f"{tmp_path}/in")
    write_lines(tmp_path / "list", ["1\tcat\t9"])
    run("import-ids @index --word-list @list")

    def run_follow(target, arguments):
        run(f"follow-{target} @index {arguments} --output @{target}.parquet")
        return spark.read.parquet(f"{tmp_path}/{target}.parquet")

    assert rows_of(run_follow("words", "@in")) == [("cat", 1, 1), ("dog", 1, 1)]
    assert rows_of(run_follow("feeds", "@in"), "tokens", "unknown_tokens") == [(2, 1)]
    assert rows_of(run_follow("catalog", "@in 'date string'"), "doc_id", "date") == [
        (1, "1999")
    ]
    assert rows_of(run_follow("trend", "@in @in cat date")) == [(1999, 1, 1, 1, 1e6)]


def test_runs_builtin_query_by_name(run, archives, capsys):
    run(f"query field_stats {archives['odd']}")
    assert "|speaker" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("verify @nothing", "No index in"),
        ("count-words @index --texts @typo", "No text lines at"),
        ("study @index correlated_words date_year", "takes these arguments: year word"),
        ("query nothing @", "choose from add_tags"),
    ],
)
def test_invalid_command_exits_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert message in capsys.readouterr().err
