"""Queries that import the archive's supplementary metadata into an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtide.fields import HIDDEN, Field
from wordtide.operators.lookup import lookup
from wordtide.plans import metadata, supplements
from wordtide.plans.layout import (
    CATALOG_TABLE,
    REGISTRY_TABLE,
    get_bridge_table_name,
    encoded_table,
    open_corpus,
)
from wordtide.queries.archive import FIELDS, Archive
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import Store
from wordtide.tables import get_supplement_table_name


def supplement_from_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the shelving TSVs and return every registered document with its shelf and plays."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(REGISTRY_TABLE)
    supplements.import_tsv_supplement(
        store, "shelving", archive.tsv_records("shelving")
    )

    store = store.reopen()
    table = get_supplement_table_name("shelving")
    labels = _read_with_schema(
        store, table, "doc_id bigint, shelf string, plays string"
    )
    ids = _read_with_schema(
        store, encoded_table(table), "doc_id bigint, shelf__id bigint"
    )
    joined = (
        store.read(REGISTRY_TABLE)
        .join(labels, "doc_id", "left")
        .join(ids, "doc_id", "left")
    )
    return joined.select("doc_id", "filename", "shelf", "shelf__id", "plays")


def supplement_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the credits and return each credited document's producers (``pos`` is 0 if none)."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(REGISTRY_TABLE)
    fields = [Field("producer", unique=False), Field("stars", HIDDEN, "integer")]
    lines = archive.table("supplement_lines").where("supplement = 'credits'")
    supplements.import_json_supplement(store, "credits", lines, "filename", fields)

    store = store.reopen()
    bridge = get_bridge_table_name("producer")
    producers = store.read(bridge).join(
        store.read(encoded_table(bridge)), ["doc_id", "pos"]
    )
    joined = store.read(get_supplement_table_name("credits")).join(
        producers, "doc_id", "left"
    )
    return joined.fillna({"pos": 0}).select(
        "doc_id", "pos", "producer", "producer__id", "stars"
    )


def supplement_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every record via the joins speaker -> hometown -> dialect area and reel -> vault."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    key_fields = [field for field in FIELDS if field.name in ("speaker", "reel")]
    metadata.prepare_metadata(
        store, ReadResult(archive.table("catalog_records")), key_fields
    )
    metadata.refresh_category_counts(store, CATALOG_TABLE)
    for name, join_key, fields in (
        ("speakers", "speaker", [Field("hometown"), Field("birth_year")]),
        ("towns", "hometown", [Field("dialect_area")]),
        ("reels", "reel", [Field("vault")]),
    ):
        supplements.import_tsv_supplement(
            store, name, archive.tsv_records(name), join_key, fields
        )
    return open_corpus(store.reopen()).documents(
        "filename", "speaker", "hometown", "birth_year", "dialect_area", "reel", "vault"
    )


def add_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tag files and return each retained line with its tag ID and tag count."""
    archive = Archive(spark, data_dir)
    store = archive.new_store(REGISTRY_TABLE)
    supplements.add_tags(store, archive.tsv_records("tags"))

    store = store.reopen()
    bridge = encoded_table(get_bridge_table_name("tag"))
    doc_tags = _read_with_schema(
        store, bridge, "line_no bigint, doc_id bigint, tag__id bigint"
    )
    dictionary = metadata.read_dictionaries(store, ["tag"]).drop("field_name")
    decoded = lookup(
        doc_tags, dictionary.toDF("tag__id", "tag", "tag__count"), "tag__id"
    )
    return decoded.select("line_no", "doc_id", "tag", "tag__id", "tag__count")


def _read_with_schema(store: Store, table: str, schema: str) -> DataFrame:
    """Conform a table with input-defined columns to ``schema``; missing columns are null."""
    return store.read(table, schema).to(StructType.fromDDL(schema))
