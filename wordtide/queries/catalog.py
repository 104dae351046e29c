"""Queries on the archive's catalog: time buckets, ids, dictionaries and their stored tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_values,
    when,
)

from wordtide.fields import LENIENT_COLLATION, named
from wordtide.functions.expressions import create_local_df
from wordtide.functions.json_values import json_type
from wordtide.operators import audit, catalog, categories, documents
from wordtide.operators.lookup import lookup
from wordtide.plans import metadata, sparse
from wordtide.plans.encoding import store_document_lengths
from wordtide.plans.layout import (
    CATALOG_TABLE,
    REGISTRY_TABLE,
    WORDS,
    dictionary_table,
    encoded_table,
    stored_fields,
)
from wordtide.queries.archive import AIR_DATE, CATEGORIES, FIELDS, GENRE, Archive
from wordtide.runtime import materialize, new_scratch_folder
from wordtide.sources.catalog import read_catalog, read_field_descriptions
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import TSV, Store


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the eight integer time buckets from each record's full or partial air date."""
    return Archive(spark, data_dir).records(*AIR_DATE.buckets)


def time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value range of each time bucket, used as the default search range."""
    return catalog.time_ranges(time_buckets(spark, data_dir), list(AIR_DATE.buckets))


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's new filenames to the previous run's TSV id registry."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(REGISTRY_TABLE, file_format=TSV)
    max_doc_id = store.read(REGISTRY_TABLE).agg(F.max("doc_id")).scalar()
    metadata.register_documents(store, archive.table("catalog_records"), TSV)
    is_new = coalesce(col("doc_id") > max_doc_id, lit(True))
    return store.reopen().read(REGISTRY_TABLE).withColumn("is_new", is_new)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to series, speaker and genre values in frequency order."""
    records = Archive(spark, data_dir).records(*(field.name for field in CATEGORIES))
    return categories.build_category_dictionary(
        categories.category_counts(records, CATEGORIES)
    )


def update_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dictionaries for the first load, then update them from the full catalog."""
    archive = Archive(spark, data_dir)
    records = archive.table("catalog_records")
    field_names = [field.name for field in CATEGORIES]

    def count_categories(df: DataFrame) -> DataFrame:
        return categories.category_counts(catalog.deduplicate_records(df), CATEGORIES)

    store = archive.new_store()
    metadata.update_dictionaries(
        store, count_categories(records.where(col("load_no") <= 1)), field_names
    )
    store = store.reopen()
    previous = metadata.read_dictionaries(store, field_names)
    metadata.update_dictionaries(store, count_categories(records), field_names)

    join_keys = ["field_name", "value_id"]
    existing = previous.select(*join_keys, lit(False).alias("is_new"))
    updated = metadata.read_dictionaries(store.reopen(), field_names)
    return updated.join(existing, join_keys, "left").fillna({"is_new": True})


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of each category that are frequent enough to offer as filters."""
    return categories.select_facet_values(category_dictionaries(spark, data_dir))


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile series, speaker and genre: distinct count, maximum length and missing count."""
    records = Archive(spark, data_dir).records(*(field.name for field in CATEGORIES))
    return categories.field_stats(records, CATEGORIES)


def encode_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode genre arrays into a dictionary-encoded bridge table, then decode the labels."""
    archive = Archive(spark, data_dir)
    registry = archive.table("id_registry")
    records = archive.records("genre")
    new_ids = documents.assign_doc_ids(archive.table("catalog_records"), registry)
    with_ids = documents.attach_doc_ids(records, registry.unionByName(new_ids))
    dictionary = categories.build_category_dictionary(
        categories.category_counts(records, [GENRE])
    )
    bridge = categories.encode_catalog(
        catalog.explode_field(with_ids, GENRE), [GENRE], dictionary
    )
    return categories.decode_category(bridge, GENRE, dictionary)


def reconcile_texts_and_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile filenames across the transcripts, catalog, id registry and completed keys."""
    tables = ("transcripts", "catalog_records", "id_registry", "completed_keys")
    return audit.reconcile(*map(Archive(spark, data_dir).table, tables))


def guess_field_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role, type and multiplicity of each JSON catalog key, and write them to a file."""
    lines = read_catalog(spark, Archive(spark, data_dir).path("catalog_lines"))
    path = f"{new_scratch_folder(spark, 'guess')}/field_descriptions.json"
    return metadata.infer_field_descriptions(lines, path)


def derive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the JSON catalog with derived time buckets, and return one row per line and bucket."""
    archive = Archive(spark, data_dir)
    derived = metadata.derive_catalog(
        archive.new_store(),
        read_catalog(spark, archive.path("catalog_lines")),
        read_field_descriptions(spark, archive.path("field_descriptions")),
    )
    return derived.select(
        "line_no", "filename", explode("buckets").alias("field_name", "bucket")
    )


def prepare_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON catalog as typed catalog and bridge tables, and list every stored value."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    metadata.prepare_metadata(
        store,
        read_catalog(spark, archive.path("catalog_lines")),
        read_field_descriptions(spark, archive.path("field_descriptions")),
    )
    return _list_stored_values(store.reopen()).drop(
        "datatype", "value_type", "value_id"
    )


def import_undescribed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON catalog using conservative schema inference, and list its values with ids."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    metadata.import_undescribed_catalog(
        store, read_catalog(spark, archive.path("catalog_lines"))
    )
    return _list_stored_values(store.reopen())


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an index's metadata using the previous run's ids, and return the encoded catalog."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(WORDS, REGISTRY_TABLE)
    metadata.prepare_metadata(
        store, ReadResult(archive.table("catalog_records")), FIELDS
    )
    store_document_lengths(store, archive.documents())
    metadata.load_metadata(store)
    buckets = [f"air_date_{unit}" for unit in ("year", "month", "week", "day")]
    encoded = store.reopen().read(encoded_table(CATALOG_TABLE))
    return encoded.select("doc_id", "nwords", "series__id", "speaker__id", *buckets)


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog with spelling variants merged, and list each value's id and label."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(REGISTRY_TABLE)
    fields = [
        replace(f, collation=LENIENT_COLLATION) if f.is_categorical else f
        for f in FIELDS
    ]
    metadata.prepare_metadata(
        store, ReadResult(archive.table("catalog_records")), fields
    )
    metadata.load_metadata(store)

    store, field_dfs = store.reopen(), []
    for entry in (
        entry for entry in stored_fields(store) if entry.field.is_categorical
    ):
        field, join_keys = entry.field, (
            ["doc_id"] if entry.field.unique else ["doc_id", "pos"]
        )
        encoded = store.read(entry.table).join(
            store.read(encoded_table(entry.table)), join_keys
        )
        pos = lit(1) if field.unique else col("pos")
        field_dfs.append(
            encoded.select("doc_id", lit(field.name), pos, field.name, field.id_name)
        )
    columns = ["doc_id", "field_name", "pos", "field_value", "value_id"]
    dictionaries = metadata.read_dictionaries(
        store, [field.name for field in CATEGORIES]
    )
    labels = dictionaries.withColumnRenamed("field_value", "label")
    values = reduce(DataFrame.union, field_dfs).toDF(*columns)
    return lookup(values, labels, ["field_name", "value_id"])


def load_sparse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON catalog with hidden fields as VARIANT, and describe each hidden value."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    raw = archive.raw_collection()
    sparse.load_sparse_catalog(store, raw.catalog, raw.fields)

    def cast_value(data_type: str, *json_types: str) -> Column:
        return when(col("json_type").isin(*json_types), col("value").cast(data_type))

    store = store.reopen()
    hidden = sparse.read_hidden_values(store).withColumnRenamed("key", "field_name")
    key_counts = materialize(
        hidden.groupBy("field_name").agg(count("*").alias("key_records"))
    )
    object_values = map_values(cast_value("map<string,variant>", "object"))
    with_filenames = hidden.join(store.read(REGISTRY_TABLE), "doc_id")
    typed_values = with_filenames.withColumn(
        "json_type", json_type(col("value"))
    ).select(
        *("doc_id", "filename", "field_name", "json_type"),
        cast_value("string", "string", "boolean").alias("string_value"),
        cast_value("double", "number").alias("number_value"),
        array_size(
            coalesce(cast_value("array<variant>", "array"), object_values)
        ).alias("entries"),
    )
    return lookup(typed_values, key_counts, "field_name")


def _list_stored_values(store: Store) -> DataFrame:
    records = store.read(CATALOG_TABLE)
    schema = (
        "doc_id bigint, filename string, field_name string, pos int, field_value string, "
        "datatype string, value_type string, value_id bigint"
    )
    field_dfs = [create_local_df(store.spark, [], schema)]
    for entry in stored_fields(store):
        field, value_id = entry.field, lit(None)
        if field.unique:
            df = records.select("doc_id", "filename", lit(1).alias("pos"), field.column)
        else:
            df = store.read(entry.table).join(
                records.select("doc_id", "filename"), "doc_id"
            )
        if store.has(dictionary_table(field.name)):
            labels = categories.get_category_labels(
                store.read(dictionary_table(field.name)), field
            )
            df = lookup(df, labels, field.name)
            value_id = named(field.id_name)
        value = field.column.cast("string")
        columns = (
            field.catalog_key,
            col("pos"),
            value,
            field.role,
            field.value_type,
            value_id,
        )
        field_dfs.append(df.select("doc_id", "filename", *map(lit, columns)))
    return reduce(DataFrame.union, field_dfs).dropna(subset="field_value")
