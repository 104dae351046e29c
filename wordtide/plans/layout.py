"""Index table names, schemas and readers, plus the settings and fields stored in the manifest."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from wordtide.fields import TIME, Field, named, check_name_collisions
from wordtide.functions.dates import BUCKETS, TimeBucket
from wordtide.operators.categories import get_category_labels
from wordtide.operators.corpus import Link
from wordtide.operators.indexed_corpus import IndexedCorpus
from wordtide.operators.lookup import broadcast_if_small
from wordtide.operators.ngrams import NGRAM_LEVELS, union_levels, word_columns
from wordtide.operators.totals import Totals
from wordtide.operators.vocabulary import MAX_WORDS
from wordtide.sources.store import Store
from wordtide.tables import (
    CATALOG_TABLE,
    DOCUMENT_POSITIONS_TABLE,
    DOCUMENT_WORDS_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    WAITING_TEXTS_TABLE,
    WORD_FORMS_TABLE,
    get_bridge_table_name,
    encoded_table,
)

WORDS = "words"
# Each shard's totals at write time, and the maximum word id available to each batch.
SHARD_TOTALS = "shard_totals"
BATCH_WORD_LIMITS = "batch_word_limits"
# Tombstones for documents whose earlier counts are no longer valid. The manifest property of the
# same name records the number of shards at the time of each numbered retraction.
RETRACTED = "retracted_counts"
# Filenames permanently excluded from the index.
WITHDRAWN = "withdrawn_documents"
# Totals aggregated across documents, by word and period and by period alone.
WORD_TOTALS = "word_totals"
PERIOD_TOTALS = "period_totals"
# Positional postings: the token positions of each word in each document.
POSITIONS = "word_positions"

# Manifest properties: the first part of the document lengths table written since the catalog's
# lengths were last refreshed, and the completed build stages.
NEWER_LENGTHS = "first_lengths_newer_than_catalog"
FINISHED_STAGES = "finished_stages"
# Whether the catalog has been reloaded since all pending texts were last matched against it.
RELOADED = "catalog_reloaded"
# High-water mark of word ids, recorded when words were last removed from the vocabulary.
HIGHEST_WORD_ID = "highest_word_id"

SCHEMAS = {
    WORDS: "word_id bigint, word string, uses bigint",
    REGISTRY_TABLE: "doc_id bigint, filename string",
    FINISHED_KEYS_TABLE: "filename string, batch_id string, digest bigint",
    DOC_LENGTHS_TABLE: "doc_id bigint, nwords bigint, run_no int",
    CATALOG_TABLE: "doc_id bigint, filename string, nwords bigint",
    WAITING_TEXTS_TABLE: "filename string, tokens array<string>, run_no int",
    DOCUMENT_WORDS_TABLE: "doc_id bigint, w1 bigint, uses bigint",
    POSITIONS: "doc_id bigint, w1 bigint, gaps array<int>",
    DOCUMENT_POSITIONS_TABLE: "doc_id bigint, w1 bigint, gaps array<int>",
    SHARD_TOTALS: "batch_id string, n int, ngram_rows bigint, uses bigint",
    BATCH_WORD_LIMITS: "batch_id string, last_word_id bigint",
    WITHDRAWN: "filename string",
}


def counts_table(n: int) -> str:
    return f"ngrams_{n}"


# Maps tables clustered by word to their copies clustered by document.
DOCUMENT_COPIES = {
    counts_table(1): DOCUMENT_WORDS_TABLE,
    POSITIONS: DOCUMENT_POSITIONS_TABLE,
}


def resolve_document_table(store: Store, table: str) -> str:
    """Return the name of a table's document-clustered copy, or its own if only it exists."""
    copy_table = DOCUMENT_COPIES[table]
    return copy_table if store.has(copy_table) or not store.has(table) else table


def counts_schema(n: int) -> str:
    return ", ".join(f"{name} bigint" for name in ["doc_id", *word_columns(n), "uses"])


def dictionary_table(field: str) -> str:
    return f"dictionary_{field}"


def spellings_table(field: str) -> str:
    """Return the name of the table that maps each spelling of a collated category to its id."""
    return f"spellings_{field}"


def report_table(name: str) -> str:
    """Return the name of a report table, which holds input that a job rejected or flagged."""
    return f"report_{name}"


def to_report_tables(**rows: DataFrame | None) -> dict[str, DataFrame]:
    """Key the reports by table name for writing to a store, skipping any that are ``None``."""
    return {
        report_table(name): report
        for name, report in rows.items()
        if report is not None
    }


def read_or_empty(store: Store, table: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, returning an empty DataFrame if it does not exist yet."""
    return store.read(table, SCHEMAS[table])


def conform_to_schema(table: str, rows: DataFrame) -> DataFrame:
    """Conform rows to a table's schema in ``SCHEMAS``, filling missing columns with nulls."""
    return rows.to(StructType.fromDDL(SCHEMAS[table]))


@dataclass(frozen=True)
class IndexSettings:
    """Settings that determine what an index stores.

    Attributes:
        mode: The tokenization mode.
        levels: The n-gram lengths to count.
        max_words: The maximum vocabulary size.
        totals: The time fields by which per-word totals are aggregated.
        positions: Whether to store token positions, to support phrase searches of any length.
        totals_by: Single-valued, uncollated categorical fields by which totals are also grouped.
    """

    mode: str = "words"
    levels: tuple[int, ...] = NGRAM_LEVELS
    max_words: int = MAX_WORDS
    totals: tuple[str, ...] = ()
    positions: bool = False
    totals_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.levels or min(self.levels) < 1:
            raise ValueError(
                "Levels are phrase lengths: give at least one, each 1 or more"
            )
        if len(set(self.totals)) < len(self.totals) or (
            self.totals and 1 not in self.levels
        ):
            raise ValueError(
                "Totals need the counts of level 1, and each time field only once"
            )
        if len(set(self.totals_by)) < len(self.totals_by) or (
            self.totals_by and not self.totals
        ):
            raise ValueError(
                "Totals by category need a time field, and each category only once"
            )

    @classmethod
    def of(cls, store: Store) -> IndexSettings:
        """Load an index's settings from its manifest, falling back to the defaults."""
        stored_items = store.get("settings", {}).items()
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in stored_items}
        )

    def counts_like(self, other: IndexSettings) -> bool:
        """Return whether both settings produce the same sharded tables from the same texts."""
        self_key, other_key = (
            (s.mode, set(s.levels), s.positions) for s in (self, other)
        )
        return self_key == other_key

    def apply_to(self, store: Store) -> None:
        """Save these settings, raising if existing counts were built with incompatible ones."""
        previous = IndexSettings.of(store)
        if has_counts(store) and not self.counts_like(previous):
            raise ValueError(
                f"The index was counted with {previous}; rebuild it to change that"
            )
        self.record_in(store)

    def record_in(self, store: Store) -> None:
        """Save these settings without a compatibility check; the caller must update the counts."""
        previous = IndexSettings.of(store)
        list_settings = {
            "levels": sorted(set(self.levels)),
            "totals": list(self.totals),
        }
        list_settings["totals_by"] = list(self.totals_by)
        with store.transaction():
            if {*self.totals, *self.totals_by} != {
                *previous.totals,
                *previous.totals_by,
            }:
                store.forget(WORD_TOTALS, PERIOD_TOTALS)
            store.set("settings", asdict(self) | list_settings)


@dataclass(frozen=True)
class StoredField:
    """A registered field with its owning table (catalog or supplement) and join key (anchor)."""

    field: Field
    owner: str
    anchor: str

    @property
    def table(self) -> str:
        return (
            self.owner if self.field.unique else get_bridge_table_name(self.field.name)
        )


def stored_fields(store: Store, owner: str | None = None) -> list[StoredField]:
    """Return the registered fields, optionally filtered to one catalog or supplement table."""
    return [
        StoredField(Field.from_description(entry), entry["owner"], entry["anchor"])
        for entry in store.get("fields", [])
        if owner in (None, entry["owner"])
    ]


def collations(store: Store) -> dict[str, str]:
    """Return the collation of each registered field that has one, keyed by field name."""
    return {
        e.field.name: e.field.collation
        for e in stored_fields(store)
        if e.field.collation
    }


def register_fields(
    store: Store, owner: str, anchor: str, fields: Sequence[Field]
) -> None:
    """Replace a table's registered fields, and record every table's join key and parent table."""
    other_entries = [entry for entry in stored_fields(store) if entry.owner != owner]
    entries = other_entries + [StoredField(field, owner, anchor) for field in fields]
    check_name_collisions(entry.field for entry in entries)
    field_tables = {"doc_id": REGISTRY_TABLE} | {
        entry.field.name: entry.table for entry in entries
    }
    orphans = sorted(
        {entry.owner for entry in entries if entry.anchor not in field_tables}
    )
    if orphans:
        raise ValueError(
            f"The anchors of {', '.join(orphans)} would no longer be fields"
        )
    old_collations = collations(store)
    for field in fields:
        if store.has(
            dictionary_table(field.name)
        ) and field.collation != old_collations.get(field.name):
            raise ValueError(
                f"The ids of {field.name!r} follow another collation; rebuild them"
            )

    with store.transaction():
        store.set("fields", [_manifest_entry(entry) for entry in entries])
        links = {
            e.table: {"anchor": e.anchor, "parent": field_tables[e.anchor]}
            for e in entries
        }
        store.set("table_links", links)


def time_measures(store: Store) -> Mapping[str, TimeBucket | None]:
    """Map each time field to the time bucket that matches its name's suffix, or to ``None``."""
    longest_first = sorted(BUCKETS, key=lambda bucket: -len(bucket.suffix))
    names = [
        entry.field.name for entry in stored_fields(store) if entry.field.role == TIME
    ]
    return {
        name: next(
            (bucket for bucket in longest_first if name.endswith(f"_{bucket.suffix}")),
            None,
        )
        for name in names
    }


def has_counts(store: Store) -> bool:
    return any(store.has(counts_table(n)) for n in IndexSettings.of(store).levels)


def read_counts(store: Store) -> dict[int, DataFrame]:
    """Read the count tables by level, excluding retracted counts. Missing tables read as empty."""
    levels = IndexSettings.of(store).levels
    schemas = {counts_table(n): counts_schema(n) for n in levels}
    readers = {
        table: partial(store.read, table, schema) for table, schema in schemas.items()
    }
    return dict(zip(levels, read_without_retracted(store, readers).values()))


def read_without_retracted(
    store: Store, readers: Mapping[str, Callable[[slice], DataFrame]]
) -> dict[str, DataFrame]:
    """Read sharded tables without retracted rows. Each reader loads a slice of a table's parts."""
    retractions = store.get(RETRACTED, [])
    retracted_df = broadcast_if_small(store.read(RETRACTED)) if retractions else None

    def read_live_rows(table: str, reader: Callable[[slice], DataFrame]) -> DataFrame:
        bounds = [0, *(shard_counts.get(table, 0) for shard_counts in retractions)]
        older_dfs = (
            reader(slice(*span)).join(
                retracted_df.where(col("number") >= number), "doc_id", "anti"
            )
            for number, span in enumerate(pairwise(bounds))
            if span[0] < span[1]
        )
        return reduce(DataFrame.unionByName, older_dfs, reader(slice(bounds[-1], None)))

    return {table: read_live_rows(table, reader) for table, reader in readers.items()}


def read_current(store: Store, table: str, by_key: bool = False) -> DataFrame:
    """Read one sharded table without retracted rows. ``by_key`` is passed to ``Store.read``."""
    reader = partial(store.read, table, SCHEMAS.get(table), by_key=by_key)
    return read_without_retracted(store, {table: reader})[table]


def read_positions(store: Store) -> DataFrame | None:
    """Read the postings without retracted rows, or return ``None`` if positions are disabled."""
    return read_current(store, POSITIONS) if IndexSettings.of(store).positions else None


def require_positions(store: Store) -> None:
    if not IndexSettings.of(store).positions:
        raise ValueError(f"{store.folder} keeps no positions; rebuild it with them")


def read_document_lengths(store: Store) -> DataFrame:
    """Return ``(doc_id, nwords)`` for documents with at least one counted word."""
    return (
        read_or_empty(store, DOC_LENGTHS_TABLE)
        .select("doc_id", "nwords")
        .where(col("nwords") > 0)
    )


def read_totals(store: Store) -> Totals | None:
    """Read the totals by word and period, or return ``None`` if this index version has none."""
    if not store.has(WORD_TOTALS):
        return None
    settings = IndexSettings.of(store)
    totals_dfs = map(store.read, (WORD_TOTALS, PERIOD_TOTALS))
    return Totals(settings.totals, *totals_dfs, settings.totals_by)


def exclude_withdrawn(store: Store, rows: DataFrame) -> DataFrame:
    """Filter out rows whose ``filename`` has been withdrawn from the index."""
    return (
        rows.join(store.read(WITHDRAWN), "filename", "anti")
        if store.has(WITHDRAWN)
        else rows
    )


def read_all_counts(store: Store) -> DataFrame:
    """Union all count tables as ``(doc_id, n, w1, ..., uses)``, with null word ids beyond ``n``."""
    return union_levels(read_counts(store))


def with_lengths(store: Store, records_df: DataFrame) -> DataFrame:
    """Join the current ``nwords`` onto records. It is null for documents that are not counted."""
    lengths_df = read_or_empty(store, DOC_LENGTHS_TABLE).select("doc_id", "nwords")
    return records_df.drop("nwords").join(lengths_df, "doc_id", "left")


def open_corpus(store: Store) -> IndexedCorpus:
    """Open an index for search and analysis, exposing bridge and supplement tables as fields.

    Uses the narrow dictionary-encoded tables where they exist. Labels are then joined from the
    dictionaries, and hidden fields from the full tables, only on demand.
    """
    records_table = _resolve_search_table(store, CATALOG_TABLE)
    links, categories = {}, []
    for entry in stored_fields(store):
        field = entry.field
        table = (
            _resolve_search_table(store, entry.table)
            if field.is_public
            else entry.table
        )
        column = (
            field.id_name
            if field.is_categorical and table != entry.table
            else field.name
        )
        if table != records_table:
            values_df = store.read(table).select(named(entry.anchor), named(column))
            links[column] = Link(values_df, entry.anchor, many=not field.unique)
        if column != field.name:
            labels_df = get_category_labels(
                store.read(dictionary_table(field.name)), field
            )
            links[field.name] = Link(labels_df, column, many=False)
            categories.append(field.name)
    return IndexedCorpus(
        records=_fill_missing_lengths(store, store.read(records_table)).fillna(
            {"nwords": 0}
        ),
        words=read_or_empty(store, WORDS),
        mode=IndexSettings.of(store).mode,
        links=links,
        count_tables=read_counts(store),
        categories=categories,
        collations=collations(store),
        stored_totals=read_totals(store),
        word_forms=(
            store.read(WORD_FORMS_TABLE, by_key=True)
            if store.has(WORD_FORMS_TABLE)
            else None
        ),
    )


def _resolve_search_table(store: Store, table: str) -> str:
    return encoded_table(table) if store.has(encoded_table(table)) else table


def _fill_missing_lengths(store: Store, records_df: DataFrame) -> DataFrame:
    """Fill in the lengths of documents that were counted after their records were stored."""
    first_new_part = store.get(NEWER_LENGTHS)
    if first_new_part is None:
        return records_df
    if first_new_part == 0:
        return with_lengths(store, records_df)
    newer_df = store.read(DOC_LENGTHS_TABLE, parts=slice(first_new_part, None))
    joined_df = records_df.join(
        newer_df.select("doc_id", col("nwords").alias("_newer")), "doc_id", "left"
    )
    return joined_df.withColumn("nwords", coalesce("_newer", "nwords")).drop("_newer")


def _manifest_entry(entry: StoredField) -> dict:
    location = {"owner": entry.owner, "table": entry.table, "anchor": entry.anchor}
    visibility = "public" if entry.field.is_public else "hidden"
    return {**entry.field.to_description(), **location, "visibility": visibility}
