"""Building an index from files on disk, then updating, querying and exporting it."""

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    get_physical_plan,
    rows_of,
    stopped_before_writing,
    make_texts_df,
)
from tests.small_index import (
    FIELD_DESCRIPTIONS,
    RECORDS,
    TEXTS,
    collection,
    collect_tables,
    violations,
    write_lines,
)
from wordtide.fields import Field
from wordtide.functions.expressions import create_local_df
from wordtide.operators.documents import tokenize_documents
from wordtide.operators.trends import Search, trend, wildcard_search
from wordtide.plans import encoding, metadata, supplements, word_list
from wordtide.plans.exports import YEAR_TOTALS, export_ngram_years
from wordtide.plans.index import (
    Collection,
    append_documents,
    build_index,
    rebuild_index,
)
from wordtide.plans.layout import (
    CATALOG_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    SCHEMAS,
    WORDS,
    IndexSettings,
    open_corpus,
    read_counts,
    read_all_counts,
)
from wordtide.plans.searches import run_saved_searches
from wordtide.runtime import materialize
from wordtide.sources.lines import read_lines
from wordtide.sources.store import TSV
from wordtide.sources.tsv import read_tsv

SEARCH_SCHEMA = "search_id long, phrase string, time_measure string, words_collation string, smoothing_span int"


def test_build_writes_ngram_counts(built):
    counts_by_level = [
        [row.uses for row in df.collect()] for df in read_counts(built).values()
    ]
    assert [len(counts) for counts in counts_by_level] == [8, 8, 7, 5, 4, 3]
    assert [sum(counts) for counts in counts_by_level] == [11, 9, 7, 5, 4, 3]
    assert rows_of(built.read(WORDS))[:3] == [(1, "cat", 3), (2, "The", 2), (3, ".", 2)]
    assert rows_of(built.read(FINISHED_KEYS_TABLE), "filename") == [
        ("d1",),
        ("d2",),
        ("d3",),
    ]
    assert violations(built) == {}


def test_build_writes_catalog_tables(built):
    assert rows_of(built.read(REGISTRY_TABLE)) == [
        (1, "d1"),
        (2, "d2"),
        (3, "d3"),
        (4, "d5"),
    ]
    encoded_df = built.read("encoded_catalog")
    assert "price" not in encoded_df.columns
    assert rows_of(
        encoded_df, "doc_id", "nwords", "date_year", "date_month_year", "author__id"
    ) == [
        (1, 8, 2000, 2, 1),
        (2, 3, 1970, None, 1),
        (3, None, None, None, 2),
        (4, None, None, None, 3),
    ]
    assert rows_of(built.read("dictionary_genre")) == [
        ("genre", 1, "pets", 3),
        ("genre", 2, "poem", 1),
    ]
    assert rows_of(built.read("encoded_bridge_genre")) == [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 1),
        (2, 1, 1),
    ]


def test_build_writes_manifest_options_and_reports(built):
    fields = {entry["field"]: entry for entry in built.get("fields")}
    assert [fields["genre"][key] for key in ("table", "anchor")] == [
        "bridge_genre",
        "doc_id",
    ]
    assert fields["price"]["visibility"] == "hidden"
    assert [entry["resolution"] for entry in built.get("unsupported_resolutions")] == [
        "hour"
    ]

    options = json.loads(Path(built.document_path(metadata.OPTIONS)).read_text())
    assert options["time_ranges"]["date_year"] == [1970, 2000]
    assert options["default_search"][0]["time_measure"] == "date_year"

    assert rows_of(built.read("report_uncatalogued_texts")) == [("d4",)]
    assert rows_of(built.read("report_repeated_filenames")) == [("d1", 2)]
    assert rows_of(built.read("report_bad_texts"), "status", "line") == [
        ("no_tab", b"notab")
    ]
    assert rows_of(built.read("report_bad_catalog_lines"), "status", "line") == [
        ("bad_json", "{bad")
    ]


def test_filters_and_grouping_use_encoded_catalog_ids(built):
    corpus = open_corpus(built).where("author", lambda author: author == "Ada")
    rates_df = trend(corpus, [Search("cat")], ["genre"])
    assert rows_of(rates_df, "genre", "nwords", "hits") == [
        ("pets", 11, 2),
        ("poem", 8, 2),
    ]
    plan = get_physical_plan(rates_df)
    assert "EqualTo(author__id,1)" in plan and "hashpartitioning(genre__id" in plan
    assert "tables/catalog" not in plan and "tables/bridge_genre" not in plan
    null_author_corpus = open_corpus(built).where(
        "author", lambda author: author.isNull()
    )
    assert rows_of(null_author_corpus.documents("filename", "price")) == [("d5", None)]


def test_interrupted_build_resumes_unfinished_stages(spark, store, built, tmp_path):
    build_index(store, collection(spark, tmp_path), stage="word_list")
    assert store.tables == [WORDS]
    with stopped_before_writing(FINISHED_KEYS_TABLE):
        build_index(store.reopen(), collection(spark, tmp_path))

    interrupted = store.reopen()
    resumed = store.reopen()
    assert interrupted.get("finished_stages") == ["metadata", "word_list"]
    assert not interrupted.has("ngrams_1")
    build_index(resumed, collection(spark, tmp_path))
    assert resumed.paths(WORDS) == store.paths(WORDS)
    assert resumed.paths(REGISTRY_TABLE) == interrupted.paths(REGISTRY_TABLE)
    assert rows_of(read_all_counts(resumed)) == rows_of(read_all_counts(built))

    build_index(store.reopen(), collection(spark, tmp_path))
    assert store.reopen().version == resumed.version


def test_build_falls_back_to_text_directory_when_text_file_is_missing(
    spark, store, tmp_path
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "d2.txt").write_text("HH AH0 {SP} AH0")
    catalog_path = write_lines(tmp_path / "catalog.jsonl", RECORDS)
    source = Collection.from_files(
        spark, catalog_path, None, f"{tmp_path}/absent", f"{tmp_path}/raw"
    )
    build_index(store, source, IndexSettings("phonemes", levels=(1,), max_words=2))

    assert rows_of(store.read(WORDS)) == [(1, "AH0", 2), (2, "SP}", 1)]
    assert rows_of(read_all_counts(store)) == [(2, 1, 1, 2), (2, 1, 2, 1)]
    assert store.has("bridge_genre") and store.has("dictionary_author")
    with pytest.raises(ValueError, match="rebuild"):
        build_index(store.reopen(), source, IndexSettings("words", levels=(1,)))
    with pytest.raises(ValueError, match="no phrases of 2"):
        trend(open_corpus(store), [Search("AH0 AH0")], ["author"])


def test_append_preserves_existing_counts_and_is_atomic_and_idempotent(
    spark, index, built, tmp_path
):
    def make_updated_collection():
        texts = [*TEXTS, "d1\trevised", "d6\tdog dog cat"]
        return collection(
            spark, tmp_path, texts, [*RECORDS, '{"filename":"d6"}', '{"filename":"d4"}']
        )

    word_list.add_stems(index)
    with stopped_before_writing("encoded_catalog"):
        append_documents(
            index.reopen(), make_updated_collection(), whole_collection=True
        )
    assert index.reopen().version == index.version

    append_documents(index, make_updated_collection(), whole_collection=True)
    assert rows_of(index.read(DOC_LENGTHS_TABLE)) == [
        (1, 8, 1),
        (2, 3, 1),
        (3, None, 1),
        (5, 3, 2),
        (6, 1, 2),
    ]
    assert rows_of(index.read(WORDS))[8:] == [
        (9, "dog", 2, "dog"),
        (10, "revised", 1, "revis"),
    ]
    assert rows_of(read_all_counts(index).where("doc_id < 5")) == rows_of(
        read_all_counts(built)
    )

    snapshot = collect_tables(index)
    append_documents(index, make_updated_collection(), whole_collection=True)
    assert collect_tables(index) == snapshot


def test_append_tokenizes_only_new_texts_when_word_list_is_full(spark, index, tmp_path):
    IndexSettings(max_words=8).apply_to(index)
    source = collection(spark, tmp_path, [*TEXTS, "d5\tdog cat"])
    with patch.object(Collection, "documents", side_effect=AssertionError):
        append_documents(index, source, whole_collection=True)
    assert rows_of(read_all_counts(index).where("doc_id = 4"), "n", "w1", "uses") == [
        (1, 1, 1)
    ]


def test_word_ids_are_reassigned_only_when_no_counts_depend_on_them(
    spark, store, index
):
    def make_documents(text):
        return tokenize_documents(make_texts_df(spark, ("d1", text)))

    word_list.build_word_list(store, make_documents("old"), TSV)
    with stopped_before_writing(WORDS):
        word_list.build_word_list(store, make_documents("lost"), TSV)
    assert rows_of(store.read(WORDS)) == [(1, "old", 1)]
    word_list.build_word_list(store, make_documents('\t"\\'), TSV)
    assert rows_of(store.reopen().read(WORDS)) == [
        (1, "\\", 1),
        (2, '"', 1),
        (3, "\t", 1),
    ]
    with pytest.raises(ValueError, match="depend on its word ids"):
        word_list.build_word_list(index, make_documents("new"))


def test_doc_ids_are_assigned_once_across_interruptions_and_reruns(spark, store):
    store.replace(
        {REGISTRY_TABLE: create_local_df(spark, [(5, "old")], SCHEMAS[REGISTRY_TABLE])},
        TSV,
    )
    initial_paths = store.paths(REGISTRY_TABLE)
    records_df = make_texts_df(
        spark, ("z", ""), ("old", ""), ("", ""), ("z", ""), (None, "")
    )
    with stopped_before_writing(REGISTRY_TABLE):
        metadata.register_documents(store, records_df, TSV)
    for _ in range(2):
        metadata.register_documents(store.reopen(), records_df, TSV)
    assert rows_of(store.reopen().read(REGISTRY_TABLE)) == [
        (5, "old"),
        (6, "z"),
        (7, ""),
    ]
    assert store.reopen().paths(REGISTRY_TABLE)[:-1] == initial_paths


def test_interrupted_update_leaves_all_dictionaries_unchanged(spark, index, built):
    field_names = ["author", "genre"]
    counts_df = create_local_df(
        spark, [("author", "Cy", 9)], "field_name string, field_value string, uses long"
    )
    with stopped_before_writing("dictionary_genre"):
        metadata.update_dictionaries(index, counts_df, field_names)
    after_df, before_df = (
        metadata.read_dictionaries(store, field_names)
        for store in (index.reopen(), built)
    )
    assert rows_of(after_df) == rows_of(before_df)


def test_prepare_metadata_with_limit_loads_only_first_records(spark, store, tmp_path):
    source = collection(spark, tmp_path)
    metadata.prepare_metadata(store, source.catalog, source.fields, limit=2)
    assert rows_of(store.read(REGISTRY_TABLE)) == [(1, "d1"), (2, "d2")]


def test_rebuild_recomputes_counts_with_existing_ids(spark, index, built, tmp_path):
    reader = index.reopen()
    records = ['{"filename":"d6","author":"Cy"}', RECORDS[1]]
    source = collection(spark, tmp_path, ["d2\tcat dog cat", "d6\that"], records)
    rebuild_index(index, source, IndexSettings(levels=(1, 2)))

    assert rows_of(index.read(WORDS)) == rows_of(built.read(WORDS))
    assert rows_of(index.read(CATALOG_TABLE), "doc_id", "filename", "nwords") == [
        (2, "d2", 2),
        (5, "d6", 1),
    ]
    assert rows_of(read_all_counts(index)) == [(2, 1, 1, None, 2), (5, 1, 7, None, 1)]
    assert rows_of(index.read("dictionary_author"), "field_value") == [
        ("Ada",),
        ("Cy",),
    ]
    assert not index.has("ngrams_3")
    assert rows_of(read_all_counts(reader)) == rows_of(read_all_counts(built))


def test_detects_integrity_violations(spark, index):
    orphan_df = create_local_df(
        spark, [(99, 77, 1)], "doc_id bigint, w1 bigint, uses bigint"
    )
    index.append({"ngrams_1": orphan_df, "ngrams_2": index.read("ngrams_2")})
    index.append(
        {
            WORDS: index.read(WORDS).limit(1),
            REGISTRY_TABLE: index.read(REGISTRY_TABLE).where("doc_id = 4"),
        }
    )
    assert list(violations(index).values()) == [1, 1, 1, 1, 2, 1, 3, 1, 1, 1]


def test_batched_encoding_resumes_without_reprocessing_or_duplicates(spark, store):
    words_df = create_local_df(spark, [(5, "a", 0), (9, "b", 0)], SCHEMAS[WORDS])
    word_list.import_word_list(store, words_df)
    registry_rows = [(doc_id, f"d{doc_id}") for doc_id in range(30)]
    metadata.import_registry(
        store, create_local_df(spark, registry_rows, SCHEMAS[REGISTRY_TABLE])
    )
    IndexSettings(levels=(2,)).apply_to(store)
    texts_df = make_texts_df(
        spark, *[(name, "a b ? a b") for _, name in registry_rows], ("stray", "a b")
    )

    with stopped_before_writing(FINISHED_KEYS_TABLE, after_writes=1):
        encoding.encode_texts(store, texts_df, batches=3)
    interrupted = store.reopen()
    resumed = store.reopen()
    assert (
        0
        < read_all_counts(interrupted).count()
        == interrupted.read(FINISHED_KEYS_TABLE).count()
        < 30
    )

    for _ in range(2):
        encoding.encode_texts(resumed, texts_df, batches=2)
    assert rows_of(read_all_counts(resumed)) == [
        (doc_id, 2, 5, 9, 2) for doc_id in range(30)
    ]
    assert resumed.paths("ngrams_2", TSV)[:1] == interrupted.paths("ngrams_2")
    assert len(resumed.paths("ngrams_2")) == 3
    assert rows_of(resumed.read("report_unregistered_texts")) == [("stray",)]


def test_load_replaces_counts_unless_a_file_is_invalid(index, built, tmp_path):
    def load_counts(word_lines, shard_lines):
        paths = write_lines(tmp_path / "words", word_lines), write_lines(
            tmp_path / "shard", shard_lines
        )
        encoding.load_word_counts(index, paths[0], {1: paths[1]})

    with pytest.raises(PySparkException, match="Not a TSV line"):
        load_counts(["1\tnull\t4"], ["2\t1\t4", "2\t1"])
    with pytest.raises(ValueError, match="word_id must be unique"):
        load_counts(["1\tnull\t4", "1\tother\t4"], ["2\t1\t4"])
    assert index.reopen().version == built.version

    load_counts(["1\tnull\t4", "2\t\\\t1"], ["2\t1\t4", "2\t2\t1"])
    assert rows_of(index.read(WORDS)) == [(1, "null", 4), (2, "\\", 1)]
    assert rows_of(read_all_counts(index.reopen())) == [(2, 1, 1, 4), (2, 1, 2, 1)]
    assert rows_of(open_corpus(index).lengths()) == [(4, 5)]
    assert violations(index) == {}


def test_supplements_can_be_chained_and_queried(spark, index, either_join, tmp_path):
    def make_tsv_df(name, *lines):
        return read_tsv(spark, write_lines(tmp_path / name, lines))

    original_paths = {table: index.paths(table) for table in index.tables}
    authors_df = make_tsv_df(
        "authors", "author\tcountry", "Ada\tUK", "Ada\tUS", "Cy\tFR"
    )
    supplements.import_tsv_supplement(index, "authors", authors_df)
    region_lines = ['{"country":"UK","region":["Europe","Isles","Europe"]}', "{cut"]
    regions_df = read_lines(spark, write_lines(tmp_path / "regions", region_lines))
    supplements.import_json_supplement(index, "regions", regions_df, "country")
    moods_df = make_tsv_df("moods", "genre\tmood", "poem\tsoft", "pets\tsoft")
    supplements.import_tsv_supplement(index, "moods", moods_df)
    supplements.add_tags(
        index,
        make_tsv_df("tags", "doc_id\ttag", "1\tx", "1\ty", "2\ty", "9\ty", "q\ty"),
    )

    corpus = open_corpus(index.reopen())
    by_region_df = trend(
        corpus.where("tag", lambda tag: tag.isin("x", "y")), [Search("cat")], ["region"]
    )
    assert rows_of(by_region_df, "region", "nwords", "hits") == [
        ("Europe", 11, 2),
        ("Isles", 11, 2),
    ]
    assert rows_of(corpus.lengths("mood")) == [("soft", 2, 11), (None, 2, 0)]
    assert rows_of(index.read("dictionary_tag")) == [
        ("tag", 1, "y", 2),
        ("tag", 2, "x", 1),
    ]
    assert rows_of(index.read("report_authors_anchors")) == [
        ("Ada", "repeated", 2),
        ("Cy", "unknown", 1),
    ]
    assert rows_of(index.read("report_regions_bad_lines"), "line") == [("{cut",)]
    assert rows_of(index.read("report_tag_bad_lines"), "anchor", "status") == [
        ("9", "unknown_anchor"),
        ("q", "bad_anchor"),
    ]
    expected_link = {"anchor": "country", "parent": "supplement_authors"}
    assert index.get("table_links")["bridge_region"] == expected_link
    assert {table: index.paths(table) for table in original_paths} == original_paths


def test_supplement_import_is_idempotent_and_validates_join_key_and_fields(
    spark, index, tmp_path
):
    def import_tsv(name, *lines, **options):
        records_df = read_tsv(spark, write_lines(tmp_path / name, lines))
        supplements.import_tsv_supplement(index, name, records_df, **options)

    import_tsv("shelves", "filename\tshelf", "d1\tA", "zz\tB")
    snapshot = collect_tables(index)
    assert snapshot["supplement_shelves"] == [(1, "A")]
    import_tsv("shelves", "filename\tshelf", "d1\tA", "zz\tB")
    with pytest.raises(ValueError, match="not a registered field"):
        import_tsv("towns", "town\tarea", "York\tNorth")
    with pytest.raises(ValueError, match="not a registered field"):
        import_tsv("shelves", "shelf\troom", "A\t1")
    with pytest.raises(ValueError, match="collide: author"):
        import_tsv("again", "filename\tAuthor", "d1\tCy", fields=[Field("Author")])
    assert collect_tables(index.reopen()) == snapshot


def test_supplement_import_tolerates_headerless_files_and_extra_columns(
    spark, index, tmp_path
):
    write_lines(
        tmp_path / "a.tsv", ["filename\tshelf\tdoc_id\t", "d1\tA\t9\t", "d2\tB"]
    )
    write_lines(tmp_path / "b.tsv", ["Shelf\tfilename\tshelf", "lost\td3\tC"])
    write_lines(tmp_path / "c.tsv", ["d5\theaderless", "d1\tD"])
    supplements.import_tsv_supplement(
        index, "shelves", read_tsv(spark, f"{tmp_path}/*.tsv")
    )
    shelves_df = index.read("supplement_shelves")
    assert rows_of(shelves_df, "doc_id", "shelf") == [(1, "A"), (2, "B"), (3, "C")]
    assert rows_of(index.read("report_shelves_bad_lines"), "status") == [
        ("no_filename",)
    ]


def test_field_names_do_not_collide_with_internal_columns(spark, store, tmp_path):
    names = [
        "text",
        "tokens",
        "record",
        "status",
        "uses",
        "n",
        "value",
        "field_name",
        "line",
    ]
    record = {"filename": "d1", **dict.fromkeys(names, "x"), "word": ["y"]}
    catalog_path = write_lines(tmp_path / "catalog", [json.dumps(record)])
    source = Collection.from_files(
        spark, catalog_path, None, write_lines(tmp_path / "texts", TEXTS)
    )
    build_index(store, source, IndexSettings(levels=(1,)))
    rates_df = trend(open_corpus(store), [Search("cat")], [*names, "word"])
    assert rows_of(rates_df, *names, "word", "hits") == [(*"x" * len(names), "y", 2)]


def test_derived_catalog_preserves_unrelated_keys(spark, store, tmp_path):
    source = collection(spark, tmp_path)
    metadata.derive_catalog(store, source.catalog, source.fields)
    lines = [line for (line,) in rows_of(store.read(metadata.DERIVED_CATALOG))]
    assert lines[2:] == [
        '{"filename":"d2","author":"Ada","genre":"pets","extra":{"kept":[1.50]},"date_year":1970}',
        '{"filename":"d3","author":"Bo","genre":null}',
        '{"filename":"d5"}',
    ]
    descriptions = json.loads(
        Path(store.document_path(metadata.DERIVED_DESCRIPTIONS)).read_text()
    )
    assert [entry["field"] for entry in descriptions[:3]] == [
        "date_year",
        "date_month_year",
        "author",
    ]


def test_field_inference_does_not_overwrite_existing_descriptions(spark, tmp_path):
    catalog = collection(spark, tmp_path).catalog
    for name in ("fields.json", "guessed.json"):
        metadata.infer_field_descriptions(catalog, f"{tmp_path}/{name}")
    assert json.loads((tmp_path / "fields.json").read_text()) == FIELD_DESCRIPTIONS
    assert FIELD_DESCRIPTIONS[2] in json.loads((tmp_path / "guessed.json").read_text())


def test_field_inference_covers_all_keys_of_a_wide_catalog(spark, tmp_path):
    lines = [
        json.dumps({"filename": "d", f"key{number}": 1}) for number in range(10_050)
    ]
    inferred_df = metadata.infer_field_descriptions(
        collection(spark, tmp_path, records=lines).catalog, f"{tmp_path}/guessed.json"
    )
    assert (
        inferred_df.count()
        == len(json.loads((tmp_path / "guessed.json").read_text()))
        == 10_050
    )


def test_runs_valid_saved_searches_and_reports_invalid_ones(
    spark, built, store, either_join
):
    searches_df = create_local_df(
        spark,
        [
            (1, "THE", "date_year", "Case_Insensitive", 30),
            (2, " ", "date_year", None, 0),
            (3, "a b c d e f g", "date_year", None, 0),
            (4, "cat", "author", None, 0),
        ],
        SEARCH_SCHEMA,
    )
    results_df = run_saved_searches(built, searches_df, store)
    mean = pytest.approx((1e6 / 3 + 250_000) / 2)
    assert rows_of(results_df, "bucket", "hits", "smoothed") == [
        (1970, 1, mean),
        (2000, 2, mean),
    ]
    assert rows_of(store.read("report_invalid_searches"), "search_id", "reason") == [
        (2, "empty_phrase"),
        (3, "phrase_length_not_indexed"),
        (4, "unknown_time_measure"),
    ]


def test_export_overwrites_previous_export(built, store):
    export_ngram_years(
        open_corpus(built), "date_year", store, levels=(1, 3), min_uses=1
    )
    exported_df = export_ngram_years(
        open_corpus(built), "date_year", store, levels=(2,), min_uses=2
    )
    assert rows_of(exported_df) == [(2, "The cat", 2000, 2, 1, 250_000.0)]
    assert sorted(store.reopen().tables) == [YEAR_TOTALS, "yearly_ngrams_2"]
    assert rows_of(store.read(YEAR_TOTALS)) == [
        (1970, 1, 3),
        (2000, 1, 8),
        (None, 2, 0),
    ]
