"""Catalog jobs for an index: document ids, typed fields, bridge tables, dictionaries and options."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.fields import SPARSE, TIME, Field, expand_derived_fields, named
from wordtide.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from wordtide.operators import categories
from wordtide.operators.audit import refuse_repeats
from wordtide.operators.catalog import (
    bucket_time_fields,
    explode_field,
    deduplicate_records,
    project_catalog,
    time_ranges,
)
from wordtide.operators.documents import get_max_doc_id, assign_sequential_ids
from wordtide.operators.inference import (
    infer_storable_fields,
    iter_inferred_fields,
    infer_fields,
)
from wordtide.operators.lookup import fits_broadcast
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    CATALOG_TABLE,
    NEWER_LENGTHS,
    PERIOD_TOTALS,
    REGISTRY_TABLE,
    RELOADED,
    SCHEMAS,
    WORD_TOTALS,
    get_bridge_table_name,
    collations,
    dictionary_table,
    encoded_table,
    register_fields,
    to_report_tables,
    spellings_table,
    stored_fields,
    with_lengths,
    exclude_withdrawn,
)
from wordtide.plans.totals import sum_totals
from wordtide.runtime import run_in_parallel, materialize, session_settings
from wordtide.sources import files
from wordtide.sources.catalog import to_json_lines, write_field_descriptions
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import PARQUET, TEXT, Store

log = logging.getLogger(__name__)

DESCRIPTIONS = "field_descriptions"
DERIVED_CATALOG = "derived_catalog"
DERIVED_DESCRIPTIONS = "derived_field_descriptions"
OPTIONS = "options"
# Store property holding the last scanned registry part and the maximum doc id up to that part.
HIGHEST_DOC_ID = "highest_doc_id"

# The initial search shown by a front end. Keys and values follow the format front ends expect.
DEFAULT_SEARCH = {
    "search_limits": [{"word": ["test"]}],
    "words_collation": "Case_Sensitive",
    "counttype": "Occurrences_per_Million_Words",
    "smoothingSpan": 0,
}


def infer_field_descriptions(
    catalog: ReadResult, path: str, cautious: bool = False
) -> DataFrame:
    """Infer field descriptions from a catalog and write them to ``path``, unless that file exists."""
    inferred_df = materialize(infer_fields(catalog.rows, cautious=cautious))
    try:
        write_field_descriptions(
            inferred_df.sparkSession, path, iter_inferred_fields(inferred_df)
        )
    except FileExistsError:
        log.warning("Keeping the field descriptions that are already in %s", path)
    return inferred_df


def import_undescribed_catalog(store: Store, catalog: ReadResult) -> None:
    """Load a JSON catalog that has no field descriptions, and store the inferred ones with it.

    Only keys with repeated values become categorical fields. The others are stored but hidden from
    searches, unless their names suggest a time field.
    """
    fields = infer_storable_fields(catalog.rows, cautious=True)
    with store.transaction():
        prepare_metadata(store, catalog, fields)
        load_metadata(store)
        store.write_document(DESCRIPTIONS, store.get(DESCRIPTIONS))


def derive_catalog(
    store: Store, catalog: ReadResult, fields: Sequence[Field]
) -> DataFrame:
    """Store a copy of a JSON catalog with its time fields replaced by buckets, for external tools.

    Every valid line is kept, with all its other keys. Returns the lines with their ``buckets``.
    """
    derived_df = materialize(bucket_time_fields(catalog.rows, fields))
    descriptions = [field.to_description() for field in expand_derived_fields(fields)]
    with store.transaction():
        _report_unsupported_buckets(store, fields)
        store.replace({DERIVED_CATALOG: to_json_lines(derived_df)}, TEXT)
        store.replace(to_report_tables(bad_catalog_lines=catalog.faults))
        store.write_document(DERIVED_DESCRIPTIONS, descriptions)
    return derived_df


def import_registry(store: Store, registry_df: DataFrame) -> None:
    """Initialize the registry with the ``(doc_id, filename)`` pairs assigned by another run."""
    if store.has(REGISTRY_TABLE):
        raise ValueError(f"{store.folder} has given out ids already")
    refuse_repeats(registry_df, "doc_id", "filename")
    store.replace({REGISTRY_TABLE: registry_df.select("doc_id", "filename")})


def register_documents(
    store: Store, records_df: DataFrame, file_format: str = PARQUET
) -> None:
    """Append ids for unregistered filenames without rewriting existing registry files."""
    unregistered_df = deduplicate_records(records_df.select("filename", "line_no"))
    if store.has(REGISTRY_TABLE):
        registered_df = LookupKeys(store, records_df, "filename").rows_in(
            REGISTRY_TABLE
        )
        unregistered_df = unregistered_df.join(registered_df, "filename", "left_anti")
    with store.transaction():
        new_docs_df = assign_sequential_ids(unregistered_df, highest_doc_id(store))
        if not (store.has(REGISTRY_TABLE) and new_docs_df.isEmpty()):
            store.append({REGISTRY_TABLE: new_docs_df}, file_format)
            highest_doc_id(store)


def highest_doc_id(store: Store) -> int | None:
    """Return the maximum assigned doc id, caching it so each registry part is scanned only once."""
    part_names = [path.rpartition("/")[2] for path in store.paths(REGISTRY_TABLE)]
    last_scanned, max_id = store.get(HIGHEST_DOC_ID, [None, None])
    first_new = part_names.index(last_scanned) + 1 if last_scanned in part_names else 0
    if first_new < len(part_names):
        new_max = get_max_doc_id(
            store.read(REGISTRY_TABLE, SCHEMAS[REGISTRY_TABLE], slice(first_new, None))
        )
        max_id = max({max_id, new_max} - {None}, default=None)
        store.set(HIGHEST_DOC_ID, [part_names[-1], max_id])
    return max_id


def prepare_metadata(
    store: Store,
    catalog: ReadResult,
    fields: Sequence[Field] | None = None,
    limit: int | None = None,
) -> None:
    """Assign document ids, and store a catalog's fields as a typed table and bridge tables.

    Overwrites the stored catalog. Records are deduplicated by filename, keeping the first line;
    duplicates and malformed lines are reported. If ``fields`` is omitted, the previous load's fields
    are reused, or inferred on the first load. ``limit`` loads only the first records, for trial runs.
    """
    fields = load_or_infer_fields(store, catalog) if fields is None else fields
    with store.transaction():
        stale_tables = {
            CATALOG_TABLE,
            *(entry.table for entry in stored_fields(store, CATALOG_TABLE)),
        }
        store.forget(WORD_TOTALS, PERIOD_TOTALS, *map(encoded_table, stale_tables))
        store_field_descriptions(store, fields)
        store.set(RELOADED, True)
        records_df = build_typed_records(exclude_withdrawn(store, catalog.rows), fields)
        records_df = (
            records_df
            if limit is None
            else materialize(records_df.orderBy("line_no").limit(limit))
        )
        register_documents(store, records_df)

        docs_df = materialize(
            with_lengths(store, records_df.join(store.read(REGISTRY_TABLE), "filename"))
        )
        duplicates_df = report_duplicate_filenames(records_df)
        store.replace(
            flatten(
                docs_df,
                expand_derived_fields(fields),
                CATALOG_TABLE,
                "doc_id",
                "filename",
                "nwords",
            )
            | to_report_tables(
                bad_catalog_lines=catalog.faults, repeated_filenames=duplicates_df
            )
        )


def build_typed_records(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the first line per filename, with typed fields and the line count in ``_lines``."""
    is_sparse = any(field.role == SPARSE for field in fields)
    with session_settings(
        lines_df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF if is_sparse else {}
    ):
        typed_df = project_catalog(lines_df, fields, "filename", "line_no")
        return materialize(deduplicate_records(typed_df, count_as="_lines"))


def store_field_descriptions(store: Store, fields: Sequence[Field]) -> None:
    """Save the catalog's field descriptions and register the corresponding stored fields."""
    with store.transaction():
        store.set(DESCRIPTIONS, [field.to_description() for field in fields])
        register_fields(store, CATALOG_TABLE, "doc_id", expand_derived_fields(fields))
        _report_unsupported_buckets(store, fields)


def load_field_descriptions(store: Store) -> list[Field]:
    """Return the field descriptions used by the most recent catalog load."""
    return [Field.from_description(entry) for entry in store.get(DESCRIPTIONS, [])]


def load_or_infer_fields(store: Store, catalog: ReadResult) -> list[Field]:
    """Return the previous load's fields, or infer them on the first load."""
    if store.get(DESCRIPTIONS) is None:
        return infer_storable_fields(catalog.rows)
    return load_field_descriptions(store)


def report_duplicate_filenames(records_df: DataFrame) -> DataFrame:
    """Return ``(filename, lines)`` for filenames that appeared on more than one line."""
    return records_df.select("filename", col("_lines").alias("lines")).where(
        "lines > 1"
    )


def flatten(
    df: DataFrame, fields: Sequence[Field], table: str, anchor: str, *extra_columns: str
) -> dict[str, DataFrame]:
    """Split typed records into a single-valued table and one bridge table per multi-valued field."""
    scalar_columns = [field.column for field in fields if field.unique]
    bridge_tables = {
        get_bridge_table_name(field.name): explode_field(df, field, anchor)
        for field in fields
        if not field.unique
    }
    return {
        table: df.select(named(anchor), *extra_columns, *scalar_columns),
        **bridge_tables,
    }


def read_dictionaries(store: Store, field_names: Iterable[str]) -> DataFrame:
    """Union the stored dictionaries of the given fields, skipping fields that have none."""
    dfs = [
        store.read(table)
        for table in map(dictionary_table, field_names)
        if store.has(table)
    ]
    return reduce(
        DataFrame.unionByName, dfs, categories.empty_dictionaries(store.spark)
    )


def read_spellings(store: Store, field_names: Sequence[str]) -> DataFrame:
    """Like :func:`read_dictionaries`, but with a row for every spelling of a merged category."""
    collated = [name for name in field_names if store.has(spellings_table(name))]
    exact_df = read_dictionaries(
        store, [name for name in field_names if name not in collated]
    )
    return reduce(
        DataFrame.unionByName, map(store.read, map(spellings_table, collated)), exact_df
    )


def update_dictionaries(
    store: Store, counts_df: DataFrame, field_names: Sequence[str]
) -> None:
    """Merge category counts into the given fields' dictionaries, preserving existing value ids."""
    collated = {
        name: collation
        for name, collation in collations(store).items()
        if name in field_names
    }
    exact_tables = {
        dictionary_table(name): name for name in field_names if name not in collated
    }
    counts_df, field_name = materialize(counts_df) if collated else counts_df, col(
        "field_name"
    )

    def update_exact() -> None:
        field_counts_df = counts_df.where(field_name.isin(*exact_tables.values()))
        if any(map(store.has, exact_tables)):
            existing_df = read_dictionaries(store, exact_tables.values())
            updated_df = categories.update_category_dictionary(
                existing_df, field_counts_df
            )
        else:
            updated_df = categories.build_category_dictionary(field_counts_df)
        store.replace(
            {
                table: updated_df.where(field_name == name)
                for table, name in exact_tables.items()
            }
        )

    def update_collated(name: str) -> None:
        field_counts_df = counts_df.where(field_name == name)
        existing_df = read_dictionaries(store, [name])
        dictionary_df, spellings_df = categories.merge_spellings(
            existing_df, field_counts_df, collated[name]
        )
        store.replace(
            {dictionary_table(name): dictionary_df, spellings_table(name): spellings_df}
        )

    updates = [partial(update_collated, name) for name in collated]
    with store.transaction():
        run_in_parallel(
            store.spark, [*updates, update_exact] if exact_tables else updates
        )


def refresh_category_counts(store: Store, owner: str) -> None:
    """Recompute the dictionary counts of the catalog or a supplement from its stored tables."""
    counts_df, field_names = _compute_category_counts(
        store, _read_owned_tables(store, owner)
    )
    if field_names:
        update_dictionaries(store, counts_df, field_names)


def adjust_dictionaries(
    store: Store,
    added: Mapping[str, DataFrame],
    removed: Mapping[str, DataFrame] | None = None,
) -> None:
    """Incrementally update dictionary counts from ``added`` and ``removed`` rows, keyed by table."""
    (added_df, names), (removed_df, removed_names) = (
        _compute_category_counts(store, t) for t in (added, removed or {})
    )
    if names := sorted({*names, *removed_names}):
        existing_df = read_spellings(store, names).drop("value_id")
        delta_df = added_df.unionByName(removed_df.withColumn("uses", -col("uses")))
        update_dictionaries(store, existing_df.unionByName(delta_df), names)


def encode_fields(store: Store, owner: str) -> None:
    """Store narrow, dictionary-encoded copies of the catalog or a supplement and its bridge tables."""
    store.replace(encode_tables(store, _read_owned_tables(store, owner)))


def encode_tables(
    store: Store, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Dictionary-encode the given tables, skipping the bridge tables of hidden fields."""
    fields_by_table = {table: _get_table_fields(store, table) for table in tables}
    labels_df = read_spellings(
        store, [field.name for fields in fields_by_table.values() for field in fields]
    )
    encode = partial(
        categories.encode_catalog,
        dictionaries=labels_df,
        small=fits_broadcast(labels_df),
    )
    return {
        encoded_table(table): encode(tables[table], fields)
        for table, fields in fields_by_table.items()
        if all(field.unique or field.is_public for field in fields)
    }


def load_metadata(store: Store) -> None:
    """Make a prepared catalog searchable: build dictionaries, lengths, encoded tables and options."""
    with store.transaction():
        refresh_category_counts(store, CATALOG_TABLE)
        refresh_catalog(store)


def refresh_catalog(store: Store) -> None:
    """Update the catalog's document lengths, and rebuild its encoded tables, totals and options."""
    with store.transaction():
        store.replace({CATALOG_TABLE: with_lengths(store, store.read(CATALOG_TABLE))})
        store.set(NEWER_LENGTHS, None)
        steps = (
            search_options,
            sum_totals,
            partial(encode_fields, owner=CATALOG_TABLE),
        )
        options, *_ = run_in_parallel(
            store.spark, [partial(step, store) for step in steps]
        )
        store.write_document(OPTIONS, options)


def search_options(store: Store, added: DataFrame | None = None) -> dict[str, Any]:
    """Build the search form options: time ranges, facet values and a default search.

    If the only change since the last build is new records, pass them as ``added`` to avoid a full
    catalog scan.
    """
    fields = [entry.field for entry in stored_fields(store, CATALOG_TABLE)]
    time_fields = [
        field.name for field in fields if field.role == TIME and field.unique
    ]
    records_df, ranges = store.read(CATALOG_TABLE), {}
    if added is not None and OPTIONS in store.get("documents", {}):
        previous_options = files.read_json(store.spark, store.document_path(OPTIONS))
        records_df = added
        ranges = previous_options["time_ranges"]
    for name, *bounds, _ in (
        time_ranges(records_df, time_fields).collect() if time_fields else []
    ):
        all_bounds = {*bounds, *ranges.get(name, [])} - {None}
        ranges[name] = [min(all_bounds, default=None), max(all_bounds, default=None)]
    options = {
        "labels": {
            field.name: field.label or field.name for field in fields if field.is_public
        },
        "default_search": [
            {**DEFAULT_SEARCH, "time_measure": name} for name in time_fields[:1]
        ],
        "time_ranges": ranges,
        "facets": {},
    }
    dictionaries_df = read_dictionaries(
        store, [f.name for f in fields if f.is_categorical]
    )
    for row in sorted(categories.select_facet_values(dictionaries_df).collect()):
        facet = {"id": row.value_id, "value": row.field_value, "uses": row.uses}
        options["facets"].setdefault(row.field_name, []).append(facet)
    return options


def _read_owned_tables(store: Store, owner: str) -> dict[str, DataFrame]:
    tables = {owner, *(entry.table for entry in stored_fields(store, owner))}
    return {table: store.read(table) for table in sorted(tables) if store.has(table)}


def _get_table_fields(store: Store, table: str) -> list[Field]:
    return [entry.field for entry in stored_fields(store) if entry.table == table]


def _compute_category_counts(
    store: Store, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Return the category counts for the given tables and the names of their categorical fields."""
    counts_df = categories.empty_dictionaries(store.spark).drop("value_id")
    field_names = []
    for table in tables:
        if fields := [
            field for field in _get_table_fields(store, table) if field.is_categorical
        ]:
            counts_df = counts_df.unionByName(
                categories.category_counts(tables[table], fields)
            )
            field_names += [field.name for field in fields]
    return counts_df, field_names


def _report_unsupported_buckets(store: Store, fields: Sequence[Field]) -> None:
    skipped = [
        {"field": field.name, **bucket._asdict()}
        for field in fields
        for bucket in field.unsupported_buckets
    ]
    for entry in skipped:
        log.warning("Skipping an unsupported time resolution: %s", entry)
    store.set("unsupported_resolutions", skipped)
