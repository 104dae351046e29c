"""Schemas and readers for a spoken-word archive, stored as Parquet tables in one directory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.fields import HIDDEN, SEARCHSTRING, TIME, Field
from wordtide.functions.dates import BUCKETS
from wordtide.operators.catalog import deduplicate_records, project_catalog
from wordtide.operators.documents import latest_texts, tokenize_documents
from wordtide.operators.supplements import parse_anchored_records, build_supplement_rows
from wordtide.operators.text_corpus import TextCorpus
from wordtide.plans.index import (
    Collection,
    append_documents,
    build_index,
    rebuild_index,
)
from wordtide.plans.layout import (
    FINISHED_KEYS_TABLE,
    REGISTRY_TABLE,
    WORDS,
    IndexSettings,
    conform_to_schema,
)
from wordtide.runtime import materialize, new_scratch_folder
from wordtide.sources.store import PARQUET, Store
from wordtide.sources.tsv import read_tsv

AIR_DATE = Field("air_date", TIME, derived=BUCKETS)
SERIES = Field("series")
SPEAKER = Field("speaker")
GENRE = Field("genre", unique=False)
CATEGORIES = (SERIES, SPEAKER, GENRE)
FIELDS = (
    AIR_DATE,
    *CATEGORIES,
    Field("reel", HIDDEN, "integer"),
    Field("duration", HIDDEN, "decimal"),
    Field("searchstring", SEARCHSTRING, "text"),
)

YEAR = "air_date_year"
MONTH = "air_date_month"
MONTH_OF_YEAR = "air_date_month_year"

SCHEMAS = {
    "transcripts": (
        "line_no bigint, load_no int, sent_at timestamp_ntz, feed string, filename string, "
        "text string"
    ),
    "phone_transcripts": "line_no bigint, filename string, text string",
    "catalog_records": (
        "line_no bigint, load_no int, sent_at timestamp_ntz, filename string, air_date string, "
        "series string, speaker string, genre array<string>, reel bigint, duration decimal(9,4), "
        "searchstring string"
    ),
    "supplement_lines": "line_no bigint, supplement string, source_file string, line string",
    "id_registry": "doc_id bigint, filename string",
    "completed_keys": "filename string, batch_id string",
    "word_list": "word_id bigint, word string, uses bigint",
    "saved_searches": (
        "search_id bigint, phrase string, series string, genre string, time_measure string, "
        "words_collation string, smoothing_span int"
    ),
    "saved_patterns": (
        "pattern_id bigint, pattern string, series string, genre string, words_collation string"
    ),
    "stored_counts": (
        "batch_id string, n int, ngram_rows bigint, doc_id bigint, w1 bigint, w2 bigint, "
        "w3 bigint, w4 bigint, w5 bigint, w6 bigint, uses bigint"
    ),
    "stored_documents": "line_no bigint, doc_id bigint, filename string, nwords bigint",
    "stored_words": "line_no bigint, word_id bigint, word string",
}

# The smallest index that supports search, snippets and counts for phrases of any length.
UNIGRAM_POSITION_SETTINGS = IndexSettings(levels=(1,), positions=True)

# Maps each index table to the archive table that seeds it with the previous run's state.
PREVIOUS_RUN_TABLES = {
    WORDS: "word_list",
    REGISTRY_TABLE: "id_registry",
    FINISHED_KEYS_TABLE: "completed_keys",
}


@dataclass(frozen=True)
class Archive:
    """Word and phonetic transcripts, their catalog and supplements, and a previous run's state."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def texts(self, table: str = "transcripts") -> DataFrame:
        """Return the latest text for each filename."""
        return latest_texts(self.table(table))

    def documents(self, *extra_columns: str) -> DataFrame:
        """Return the latest text for each filename, tokenized into a ``tokens`` column."""
        return tokenize_documents(self.texts(), *extra_columns)

    def records(self, *fields: str) -> DataFrame:
        """Return the first catalog row per filename, with the requested fields or time buckets."""
        buckets = tuple(
            bucket for name, bucket in AIR_DATE.buckets.items() if name in fields
        )
        selected = [
            replace(AIR_DATE, derived=buckets),
            *(f for f in FIELDS if f.name in fields),
        ]
        records = deduplicate_records(self.table("catalog_records"))
        return project_catalog(records, selected, "filename").select(
            "filename", *fields
        )

    def corpus(self, *fields: str) -> TextCorpus:
        """Return a corpus of the word transcripts and their records, with the requested fields."""
        return TextCorpus.from_texts(self.texts(), self.records(*fields))

    def searched(self, *fields: str) -> TextCorpus:
        """Like :meth:`corpus`, but without persisting tokens, for single-pass queries."""
        return TextCorpus.from_texts(
            self.texts(), self.records(*fields), keep_tokens=False
        )

    def collection(self, texts: str = "transcripts") -> Collection:
        """Return a transcript table and the catalog as a collection to index."""
        return Collection.from_tables(
            self.table(texts), self.table("catalog_records"), FIELDS
        )

    def raw_collection(self, from_directory: bool = False) -> Collection:
        """Read raw text lines or a directory tree, with the JSON catalog and field descriptions."""
        metadata_paths = map(self.path, ("catalog_lines", "field_descriptions"))
        lines_path = None if from_directory else self.path("text_lines")
        return Collection.from_files(
            self.spark, *metadata_paths, lines_path, self.path("text_files")
        )

    def built_index(
        self, collection: Collection, settings: IndexSettings | None = None
    ) -> Store:
        """Build a new index from a collection and return the reopened store."""
        store = self.new_store()
        build_index(store, collection, settings)
        return store.reopen()

    def rebuilt_index(
        self, collection: Collection, settings: IndexSettings | None = None
    ) -> Store:
        """Index a collection using the previous run's word and document ids, then reopen it."""
        store = self.new_store(WORDS, REGISTRY_TABLE)
        rebuild_index(store, collection, settings)
        return store.reopen()

    def grown_index(self, settings: IndexSettings | None = None) -> Store:
        """Append the first load to an empty index, then all loads, reopening after each append."""
        tables = map(self.table, ("transcripts", "catalog_records"))
        first_load = Collection.from_tables(
            *(t.where(col("load_no") <= 1) for t in tables), FIELDS
        )
        store = self.new_store()
        (settings or IndexSettings()).apply_to(store)
        for collection in (first_load, self.collection()):
            append_documents(store, collection, whole_collection=True)
            store = store.reopen()
        return store

    @cached_property
    def all_tsv_records(self) -> DataFrame:
        """The records parsed from the TSV files of all supplements."""
        return read_tsv(self.spark, self.path("supplement_lines"), ending=".tsv")

    def tsv_records(self, supplement: str) -> DataFrame:
        return self.all_tsv_records.where(col("supplement") == supplement)

    def side_table(self, supplement: str, anchor: str, field: str) -> DataFrame:
        """Return a lookup table of one text field of a TSV supplement, unique on ``anchor``."""
        records = parse_anchored_records(self.tsv_records(supplement), anchor)
        return materialize(
            build_supplement_rows(records, Field(anchor), [Field(field)])
        )

    def new_store(self, *seed_tables: str, file_format: str = PARQUET) -> Store:
        """Create a store in the shared directory, optionally seeded from the previous run."""
        store = Store(self.spark, new_scratch_folder(self.spark, "index"))
        tables = {name: self.table(PREVIOUS_RUN_TABLES[name]) for name in seed_tables}
        store.replace(
            {name: conform_to_schema(name, df) for name, df in tables.items()},
            file_format,
        )
        return store
