"""Command-line interface. Each command is a thin wrapper over ``plans``, ``streaming`` or ``operators``."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, lit

from wordtide.fields import named
from wordtide.functions.dates import bucket_ordinal
from wordtide.operators import contexts, trends
from wordtide.plans import (
    copies,
    documents,
    encoding,
    exports,
    index,
    levels,
    lexicon,
    maintenance,
    metadata,
    searches,
    sparse,
    supplements,
    totals,
    word_list,
)
from wordtide.plans.layout import (
    REGISTRY_TABLE,
    SCHEMAS,
    WORDS,
    IndexSettings,
    open_corpus,
    time_measures,
)
from wordtide.plans.merging import merge_indexes
from wordtide.plans.retirement import retire_rare_words
from wordtide.plans.salvage import salvage_index
from wordtide.queries import discover_queries
from wordtide.sources.catalog import (
    read_catalog,
    read_field_descriptions,
    write_catalog_json,
)
from wordtide.sources.lines import read_lines
from wordtide.sources.store import PARQUET, TSV, Store
from wordtide.sources.tsv import read_headerless_tsv, read_tsv
from wordtide.streaming.catalog import stream_catalog_upsert
from wordtide.streaming.feeds import stream_feed_volume
from wordtide.streaming.inbox import read_deliveries
from wordtide.streaming.index import stream_searchable_index
from wordtide.streaming.ingest import ingest_catalogued_texts, ingest_text_stream
from wordtide.streaming.trend import stream_word_trend
from wordtide.streaming.word_counts import stream_word_counts
from wordtide.studies import change, composition, networks, phrases, spellings, words

# Analyses that require only a corpus and string arguments (mostly field names).
STUDIES = {
    analysis.__name__: analysis
    for analysis in (
        change.correlated_words,
        change.rising_and_falling_words,
        change.seasonal_profile,
        change.trend_standard_errors,
        change.word_bursts,
        change.word_context_shift,
        change.year_divergence,
        composition.composition_adjusted_trend,
        composition.corpus_size_cube,
        networks.collocation_families,
        networks.word_network_rank,
        phrases.collocations,
        phrases.phrase_completions,
        phrases.top_ngrams,
        phrases.vocabulary_growth,
        spellings.spelling_trends,
        trends.wildcard_search,
        words.distinctive_words,
        words.document_keywords,
        words.lexical_diversity,
        words.word_dispersion,
    )
}

Option = tuple[tuple[str, ...], dict[str, Any]]
Command = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def option(*flags: str, **kwargs: Any) -> Option:
    return flags, kwargs


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


INDEX_OPTION = option("index", help="folder of the index")
CATALOG_OPTION = option("--catalog", required=True, help="JSON Lines catalog")
FIELDS_OPTION = option(
    "--fields", help="field descriptions; if left out, kept or else guessed"
)
FORMAT_OPTION = option(
    "--format", choices=(TSV, PARQUET), default=TSV, help="format of the files written"
)
UNESCAPED_OPTION = option(
    "--unescaped",
    dest="escaped",
    action="store_false",
    help="the TSV files use no escapes",
)
CRLF_OPTION = option(
    "--crlf", action="store_true", help="lines end in a carriage return and a line feed"
)
TEXT_OPTIONS = (
    option("--texts", help="file, folder or glob of 'filename TAB text' lines"),
    option(
        "--text-directory", help="tree of .txt files, used if there are no text lines"
    ),
)
KEY_SCHEMA = "line_no bigint, filename string"
TEXT_SCHEMA = f"{KEY_SCHEMA}, text string"
TEXT_STREAM_OPTION = option(
    "texts", help=f"folder in which Parquet files of ({TEXT_SCHEMA}) arrive"
)
RECORD_STREAM_OPTION = option(
    "records", help="folder in which Parquet files of records arrive"
)
SETTINGS_OPTIONS = (
    option(
        "--mode",
        help="kind of tokens: words (the default), phonemes or pattern:<regex>",
    ),
    option(
        "--levels",
        type=int,
        nargs="+",
        help="phrase lengths to count (default: 1 to 6)",
    ),
    option("--max-words", type=int, help="size of the word list (default: 1000000)"),
    option(
        "--positions",
        action="store_true",
        help="store each word's places too, for locate",
    ),
)
SHOW_OPTION = option(
    "--show", nargs="+", default=[], help="catalog fields to add to the result"
)
PHRASE_OPTIONS = (option("phrases", help="file with one per line"), option("folder"))
WIDTH_OPTION = option(
    "--width", type=int, default=contexts.CONTEXT_WIDTH, help="tokens on either side"
)
OUTPUT_OPTIONS = (
    option(
        "--output", help="new folder for the result as Parquet; else its top is printed"
    ),
    option("--rows", type=int, default=50, help="rows to print"),
)


@command(
    INDEX_OPTION,
    CATALOG_OPTION,
    FIELDS_OPTION,
    *TEXT_OPTIONS,
    *SETTINGS_OPTIONS,
    option("--stage", choices=index.STAGES),
)
def build(spark: SparkSession, args: Namespace) -> None:
    """Build an index, or resume an interrupted build."""
    store = Store(spark, args.index)
    index.build_index(
        store, _load_collection(spark, args), _resolve_settings(store, args), args.stage
    )


@command(
    INDEX_OPTION,
    CATALOG_OPTION,
    FIELDS_OPTION,
    *TEXT_OPTIONS,
    option(
        "--whole",
        action="store_true",
        help="this is all input so far; recount word totals",
    ),
)
def append(spark: SparkSession, args: Namespace) -> None:
    """Append a batch of texts and records, preserving the existing index data."""
    index.append_documents(
        Store(spark, args.index), _load_collection(spark, args), args.whole
    )


@command(INDEX_OPTION, CATALOG_OPTION, FIELDS_OPTION, *TEXT_OPTIONS, *SETTINGS_OPTIONS)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the counts for all documents, preserving word IDs and document IDs."""
    store = _open_existing_index(spark, args)
    index.rebuild_index(
        store, _load_collection(spark, args), _resolve_settings(store, args)
    )


@command(
    INDEX_OPTION,
    *TEXT_OPTIONS,
    *SETTINGS_OPTIONS,
    FORMAT_OPTION,
    option("--afresh", action="store_true"),
)
def count_words(spark: SparkSession, args: Namespace) -> None:
    """Build the vocabulary or merge new counts into it; --afresh reassigns all ranks and IDs."""
    store = Store(spark, args.index)
    settings = _resolve_settings(store, args)
    job = word_list.build_word_list if args.afresh else word_list.update_word_list
    with store.transaction():
        settings.apply_to(store)
        job(store, _load_collection(spark, args).documents(settings.mode), args.format)


@command(
    INDEX_OPTION,
    option("--word-list", help="TSV of id, word, count"),
    option("--registry", help="TSV of id, filename"),
    UNESCAPED_OPTION,
)
def import_ids(spark: SparkSession, args: Namespace) -> None:
    """Initialize an index from an existing vocabulary, a document ID registry, or both."""
    store = Store(spark, args.index)
    read_table = partial(read_headerless_tsv, spark, escaped=args.escaped)
    if args.word_list:
        word_list.import_word_list(store, read_table(args.word_list, SCHEMAS[WORDS]))
    if args.registry:
        metadata.import_registry(
            store, read_table(args.registry, SCHEMAS[REGISTRY_TABLE])
        )


@command(INDEX_OPTION, CATALOG_OPTION, FORMAT_OPTION)
def assign_ids(spark: SparkSession, args: Namespace) -> None:
    """Assign sequential document IDs to new filenames in the catalog."""
    records_df = read_catalog(spark, args.catalog).rows
    metadata.register_documents(Store(spark, args.index), records_df, args.format)


@command(
    INDEX_OPTION,
    *TEXT_OPTIONS,
    *SETTINGS_OPTIONS,
    FORMAT_OPTION,
    option("--batches", type=int, default=1),
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode pending texts in batches, using the stored vocabulary and registry."""
    store = _open_existing_index(spark, args)
    _resolve_settings(store, args).apply_to(store)
    encoding.encode_texts(
        store, _load_collection(spark, args).texts.rows, args.batches, args.format
    )


@command(
    INDEX_OPTION,
    option("--word-list", required=True, help="TSV of id, word, count"),
    option(
        "--shards",
        nargs="+",
        required=True,
        help="one folder or glob per level, from 1",
    ),
    UNESCAPED_OPTION,
)
def load_counts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the vocabulary and count tables with data from TSV files."""
    shards_by_level = dict(enumerate(args.shards, 1))
    encoding.load_word_counts(
        Store(spark, args.index), args.word_list, shards_by_level, args.escaped
    )


@command(
    INDEX_OPTION,
    CATALOG_OPTION,
    FIELDS_OPTION,
    option("--limit", type=int, help="records to take, for a trial"),
)
def load_metadata(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the metadata tables of an index, leaving its counts unchanged."""
    store = Store(spark, args.index)
    collection = _load_collection(spark, args)
    with store.transaction():
        metadata.prepare_metadata(
            store, collection.catalog, collection.fields, args.limit
        )
        metadata.load_metadata(store)


@command(
    INDEX_OPTION,
    CATALOG_OPTION,
    option("--fields", required=True, help="field descriptions"),
)
def derive_catalog(spark: SparkSession, args: Namespace) -> None:
    """Store the JSON catalog with its dates replaced by time buckets."""
    collection = _load_collection(spark, args)
    metadata.derive_catalog(
        Store(spark, args.index), collection.catalog, collection.fields
    )


@command(INDEX_OPTION, CATALOG_OPTION)
def import_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load a catalog without field descriptions; only fields with repeated values become categorical."""
    metadata.import_undescribed_catalog(
        Store(spark, args.index), read_catalog(spark, args.catalog)
    )


@command(
    INDEX_OPTION,
    CATALOG_OPTION,
    option("--fields", help="field descriptions; if left out, guessed"),
)
def load_sparse(spark: SparkSession, args: Namespace) -> None:
    """Load a catalog with any number of sparse keys, storing all hidden values as VARIANT."""
    collection = _load_collection(spark, args)
    sparse.load_sparse_catalog(
        Store(spark, args.index), collection.catalog, collection.fields
    )


@command(
    INDEX_OPTION, option("key", nargs="?", help="all keys if none"), *OUTPUT_OPTIONS
)
def hidden(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the hidden values of a sparse catalog."""
    return sparse.read_hidden_values(_open_existing_index(spark, args), args.key)


@command(
    CATALOG_OPTION,
    option("--fields", required=True, help="file to write, if absent"),
    option(
        "--cautious",
        action="store_true",
        help="hide the fields whose values do not repeat",
    ),
    *OUTPUT_OPTIONS,
)
def guess_fields(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer field descriptions from a catalog."""
    catalog = read_catalog(spark, args.catalog)
    return metadata.infer_field_descriptions(catalog, args.fields, args.cautious)


@command(
    option("files", help="headed TSV files"),
    option("folder", help="new folder"),
    CRLF_OPTION,
)
def tsv_to_json(spark: SparkSession, args: Namespace) -> None:
    """Convert TSV files with a header row to JSON Lines."""
    write_catalog_json(read_tsv(spark, args.files, crlf=args.crlf), args.folder)


@command(
    INDEX_OPTION,
    option("name", help="name of the supplement"),
    option("files", help="headed TSV files, whose first column is the anchor"),
    option(
        "--json",
        metavar="ANCHOR",
        help="read JSON Lines instead, with this key as anchor",
    ),
    FIELDS_OPTION,
    CRLF_OPTION,
)
def supplement(spark: SparkSession, args: Namespace) -> None:
    """Add supplementary fields, joined on the document or on another field."""
    store = _open_existing_index(spark, args)
    fields = read_field_descriptions(spark, args.fields) if args.fields else None
    if args.json:
        lines_df = read_lines(spark, args.files)
        supplements.import_json_supplement(
            store, args.name, lines_df, args.json, fields
        )
    else:
        records = read_tsv(spark, args.files, crlf=args.crlf)
        supplements.import_tsv_supplement(store, args.name, records, fields=fields)


@command(
    INDEX_OPTION,
    option("files", help="headed TSV files of anchor and label"),
    CRLF_OPTION,
)
def add_tags(spark: SparkSession, args: Namespace) -> None:
    """Add a many-to-many categorical field."""
    supplements.add_tags(
        _open_existing_index(spark, args), read_tsv(spark, args.files, crlf=args.crlf)
    )


@command(INDEX_OPTION)
def stem(spark: SparkSession, args: Namespace) -> None:
    """Add stems to the vocabulary table."""
    word_list.add_stems(_open_existing_index(spark, args))


@command(INDEX_OPTION)
def index_words(spark: SparkSession, args: Namespace) -> None:
    """Index the vocabulary for case-insensitive and fuzzy lookups."""
    lexicon.index_lexicon(_open_existing_index(spark, args))


@command(
    INDEX_OPTION,
    TEXT_STREAM_OPTION,
    option(
        "--records",
        help="folder in which Parquet records arrive; texts then wait for theirs",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the texts received since the last run, with exactly-once semantics."""
    store = _open_existing_index(spark, args)
    if args.records:
        ingest_catalogued_texts(store, args.texts, args.records)
    else:
        ingest_text_stream(store, read_deliveries(spark, args.texts, TEXT_SCHEMA))


@command(
    INDEX_OPTION,
    option("--texts", required=True, help="folder in which files of text lines arrive"),
    option("--catalog", required=True, help="folder in which JSON Lines files arrive"),
    option("--fields", required=True, help="field descriptions"),
)
def follow_index(spark: SparkSession, args: Namespace) -> None:
    """Incrementally index the raw texts and records received since the last run."""
    fields = read_field_descriptions(spark, args.fields)
    stream_searchable_index(
        _open_existing_index(spark, args), args.texts, args.catalog, fields
    )


@command(INDEX_OPTION, TEXT_STREAM_OPTION, *OUTPUT_OPTIONS)
def follow_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the streaming word counts with new and corrected texts."""
    store = Store(spark, args.index)
    texts_df = read_deliveries(spark, args.texts, TEXT_SCHEMA)
    return stream_word_counts(store, texts_df, IndexSettings.of(store).mode)


@command(INDEX_OPTION, TEXT_STREAM_OPTION, *OUTPUT_OPTIONS)
def follow_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the daily volume per feed; the texts must also have feed and sent_at columns."""
    texts_df = read_deliveries(
        spark, args.texts, f"{TEXT_SCHEMA}, feed string, sent_at timestamp_ntz"
    )
    return stream_feed_volume(_open_existing_index(spark, args), texts_df)


@command(
    INDEX_OPTION,
    RECORD_STREAM_OPTION,
    option("columns", help="such as 'date string'"),
    *OUTPUT_OPTIONS,
)
def follow_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and corrected records into the streaming catalog."""
    records_df = read_deliveries(spark, args.records, f"{KEY_SCHEMA}, {args.columns}")
    return stream_catalog_upsert(Store(spark, args.index), records_df)


@command(
    INDEX_OPTION,
    TEXT_STREAM_OPTION,
    RECORD_STREAM_OPTION,
    option("word"),
    option("date_field"),
    *OUTPUT_OPTIONS,
)
def follow_trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the streaming yearly trend for one word with new texts and records."""
    store = _open_existing_index(spark, args)
    texts_df = read_deliveries(spark, args.texts, TEXT_SCHEMA)
    records_df = read_deliveries(
        spark, args.records, f"{KEY_SCHEMA}, {args.date_field} string"
    )
    return stream_word_trend(store, texts_df, records_df, args.word, args.date_field)


@command(INDEX_OPTION, option("filenames", help="file with one filename per line"))
def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete documents and their records from the index."""
    filenames_df = _read_lines_as_column(spark, args.filenames, "filename")
    maintenance.withdraw_documents(_open_existing_index(spark, args), filenames_df)


@command(INDEX_OPTION, CATALOG_OPTION)
def correct_records(spark: SparkSession, args: Namespace) -> None:
    """Update the stored records that differ from the given catalog."""
    records_df = read_catalog(spark, args.catalog).rows
    maintenance.correct_records(_open_existing_index(spark, args), records_df)


@command(
    INDEX_OPTION,
    option("levels", type=int, nargs="+", help="all phrase lengths to hold"),
)
def change_levels(spark: SparkSession, args: Namespace) -> None:
    """Drop n-gram levels, or compute new ones from the positional index."""
    levels.change_levels(_open_existing_index(spark, args), args.levels)


@command(INDEX_OPTION, option("keep", type=int, help="number of words to keep"))
def retire_words(spark: SparkSession, args: Namespace) -> None:
    """Prune the index to its most frequent words, without reading the source texts."""
    retire_rare_words(_open_existing_index(spark, args), args.keep)


@command(
    INDEX_OPTION,
    option("measures", nargs="*", help="time fields; none stops keeping totals"),
    option(
        "--by",
        nargs="+",
        default=[],
        help="single-valued categories to split the totals by",
    ),
)
def keep_totals(spark: SparkSession, args: Namespace) -> None:
    """Materialize word totals per period, which then serve simple trend queries."""
    totals.keep_totals(_open_existing_index(spark, args), args.measures, args.by)


@command(INDEX_OPTION, *TEXT_OPTIONS)
def revise(spark: SparkSession, args: Namespace) -> None:
    """Recompute the counts for documents from their revised texts."""
    maintenance.revise_documents(
        _open_existing_index(spark, args), _load_collection(spark, args).texts.rows
    )


@command(INDEX_OPTION, *TEXT_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill counts for words added to the vocabulary after a document was indexed."""
    store = _open_existing_index(spark, args)
    documents_df = _load_collection(spark, args).documents(IndexSettings.of(store).mode)
    maintenance.backfill_new_words(store, documents_df)


@command(
    INDEX_OPTION,
    option("other", help="the second index"),
    option("folder", help="new folder"),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge two indexes into a new one, preserving the IDs of the first."""
    other_store = _open_existing_index(spark, Namespace(index=args.other))
    merge_indexes(
        _open_existing_index(spark, args), other_store, Store(spark, args.folder)
    )


@command(
    INDEX_OPTION,
    *(
        option(f"--{name}", required=True, help=f"Parquet table of the damaged {name}")
        for name in ("counts", "totals", "documents", "words")
    ),
)
def salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover the valid data from corrupt shards into a new index."""
    input_dfs = map(
        spark.read.parquet, (args.counts, args.totals, args.documents, args.words)
    )
    salvage_index(*input_dfs, Store(spark, args.index))


@command(INDEX_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the table parts created by appends and purge retracted counts from the files."""
    maintenance.compact_index(_open_existing_index(spark, args))


@command(INDEX_OPTION)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the orphaned directories left by older versions or interrupted jobs."""
    for path in _open_existing_index(spark, args).unused_folders():
        print(path)


@command(INDEX_OPTION, *OUTPUT_OPTIONS)
def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the violations of each integrity constraint on the index tables."""
    return maintenance.verify_index(_open_existing_index(spark, args))


@command(
    INDEX_OPTION,
    option("--repair", action="store_true", help="derive damaged ones again"),
    *OUTPUT_OPTIONS,
)
def verify_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the per-document copies, totals and lookup tables against their source tables."""
    job = copies.repair_copies if args.repair else copies.verify_copies
    return job(_open_existing_index(spark, args))


@command(
    INDEX_OPTION,
    option("table", nargs="?", help="table or report; all are listed if none"),
    *OUTPUT_OPTIONS,
)
def show(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read a stored table, or list all tables with their paths."""
    store = _open_existing_index(spark, args)
    if args.table:
        return store.read(args.table)
    for table in sorted(store.tables):
        print(table, *store.paths(table))
    return None


@command(
    INDEX_OPTION,
    option("phrases", nargs="+"),
    option(
        "--by", nargs="+", required=True, help="fields to group by, the time field last"
    ),
    option("--collation", choices=trends.COLLATIONS, default="exact"),
    option(
        "--where", nargs="+", action="append", default=[], metavar=("FIELD", "VALUE")
    ),
    option(
        "--between",
        nargs=3,
        action="append",
        default=[],
        metavar=("FIELD", "LOW", "HIGH"),
    ),
    option("--smooth", type=int, default=0, help="buckets either side to average over"),
    *OUTPUT_OPTIONS,
)
def trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the frequency per million words of the given phrases."""
    store = _open_existing_index(spark, args)
    corpus = open_corpus(store)
    for field, *values in args.where:
        corpus = corpus.where(
            field, _isin_predicate(values, corpus.collations.get(field))
        )
    for field, low, high in args.between:
        corpus = corpus.where(field, _between_predicate(low, high))
    phrase_searches = [trends.Search(phrase, args.collation) for phrase in args.phrases]
    rates_df = trends.trend(corpus, phrase_searches, args.by)
    if args.smooth:
        *series_fields, time_field = args.by
        ordinal = bucket_ordinal(
            named(time_field), time_measures(store).get(time_field)
        )
        rates_df = trends.smooth(
            rates_df, ["phrase", *series_fields], ordinal, lit(args.smooth)
        )
    return rates_df.orderBy("phrase", *map(named, args.by))


@command(
    INDEX_OPTION,
    option("searches", help="Parquet table of searches"),
    option("folder"),
    option(
        "--facets",
        nargs="+",
        help="categories to count the hits by, instead of over time",
    ),
    *OUTPUT_OPTIONS,
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a table of saved searches, writing results and a report of invalid searches to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    searches_df = spark.read.parquet(args.searches)
    if args.facets:
        return searches.search_facet_counts(
            store, searches_df, args.facets, output_store
        )
    return searches.run_saved_searches(store, searches_df, output_store)


@command(
    INDEX_OPTION,
    option("filenames", help="file with one filename per line"),
    SHOW_OPTION,
    *OUTPUT_OPTIONS,
)
def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the status and word counts of the given documents."""
    filenames_df = _read_lines_as_column(spark, args.filenames, "filename")
    return documents.look_up_documents(
        _open_existing_index(spark, args), filenames_df, *args.show
    )


@command(
    INDEX_OPTION,
    option("filenames", help="file with one filename per line"),
    *OUTPUT_OPTIONS,
)
def restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct the tokens of the given documents from the positional index."""
    filenames_df = _read_lines_as_column(spark, args.filenames, "filename")
    return documents.reconstruct_tokens(_open_existing_index(spark, args), filenames_df)


@command(INDEX_OPTION, *PHRASE_OPTIONS, SHOW_OPTION, *OUTPUT_OPTIONS)
def locate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find phrases of any length in the positional index and write all occurrences to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    phrases_df = _read_lines_as_column(spark, args.phrases, "phrase")
    return searches.locate_phrases(store, phrases_df, output_store, *args.show)


@command(INDEX_OPTION, *PHRASE_OPTIONS, WIDTH_OPTION, SHOW_OPTION, *OUTPUT_OPTIONS)
def quote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every occurrence of the given phrases, with its context window, to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    phrases_df = _read_lines_as_column(spark, args.phrases, "phrase")
    return searches.quote_phrases(
        store, phrases_df, output_store, *args.show, width=args.width
    )


@command(
    INDEX_OPTION,
    *PHRASE_OPTIONS,
    WIDTH_OPTION,
    option("--min-uses", type=int, default=contexts.MIN_USES),
    *OUTPUT_OPTIONS,
)
def collocates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the words that co-occur with each given phrase and write the counts to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    phrases_df = _read_lines_as_column(spark, args.phrases, "phrase")
    return searches.phrase_collocates(
        store, phrases_df, output_store, args.width, args.min_uses
    )


@command(
    INDEX_OPTION,
    option("terms", help="file with one per line"),
    option("folder"),
    *OUTPUT_OPTIONS,
)
def suggest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the words within edit distance 2 of each out-of-vocabulary term to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    return lexicon.suggest_spellings(
        store, _read_lines_as_column(spark, args.terms, "term"), output_store
    )


@command(
    INDEX_OPTION,
    option("name", choices=STUDIES),
    option("arguments", nargs="*"),
    *OUTPUT_OPTIONS,
)
def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis on an index, for example: distinctive_words author."""
    analysis = STUDIES[args.name]
    _, *parameters = inspect.signature(analysis).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    if len(args.arguments) != len(required_params):
        raise ValueError(
            f"{args.name} takes these arguments: {' '.join(required_params) or 'none'}"
        )
    return analysis(open_corpus(_open_existing_index(spark, args)), *args.arguments)


@command(INDEX_OPTION, option("year", help="the year field"), option("folder"))
def export_years(spark: SparkSession, args: Namespace) -> None:
    """Export the yearly counts of all recurring n-grams to a directory."""
    store = _open_existing_index(spark, args)
    output_store = Store(spark, args.folder)
    ngram_levels = IndexSettings.of(store).levels
    exports.export_ngram_years(
        open_corpus(store), args.year, output_store, ngram_levels
    )


@command(option("name", help="such as word_trend"), option("data_dir"), *OUTPUT_OPTIONS)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against the tables of an archive."""
    queries = discover_queries()
    if args.name not in queries:
        names = sorted(
            queries, key=lambda name: (name.partition("_")[0], name.count("_"), name)
        )
        raise ValueError(f"No query {args.name!r}; choose from {', '.join(names)}")
    return queries[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    parser = argparse.ArgumentParser(
        prog="wordtide", description="Word frequencies over time."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"wordtide {args.command}").getOrCreate()
    handler, _ = COMMANDS[args.command]
    try:
        result_df = handler(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"wordtide {args.command}: {error}\n")
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0


def _open_existing_index(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.index)
    if not store.tables:
        raise FileNotFoundError(f"No index in {args.index}")
    return store


def _load_collection(spark: SparkSession, args: Namespace) -> index.Collection:
    paths = (
        getattr(args, name, None)
        for name in ("catalog", "fields", "texts", "text_directory")
    )
    return index.Collection.from_files(spark, *paths)


def _resolve_settings(store: Store, args: Namespace) -> IndexSettings:
    overrides = {"mode": args.mode, "levels": tuple(args.levels or ())}
    overrides |= {"max_words": args.max_words, "positions": args.positions}
    return replace(
        IndexSettings.of(store),
        **{name: overrides[name] for name in overrides if overrides[name]},
    )


def _read_lines_as_column(
    spark: SparkSession, path: str, column_name: str
) -> DataFrame:
    return read_lines(spark, path).select(F.col("line").alias(column_name))


def _isin_predicate(
    values: Sequence[str], collation: str | None
) -> Callable[[Column], Column]:
    return lambda col: collate(col.cast("string"), collation or "UTF8_BINARY").isin(
        *values
    )


def _between_predicate(low: str, high: str) -> Callable[[Column], Column]:
    return lambda col: col.between(low, high)
