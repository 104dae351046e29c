"""Jobs that add fields to a stored index without modifying the registry or the counts.

Importing under an existing name overwrites that supplement and preserves its value ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wordtide.fields import HIDDEN, Field, expand_derived_fields, named
from wordtide.operators.catalog import project_catalog, extract_typed_value
from wordtide.operators.categories import get_category_labels, canonicalize_spellings
from wordtide.operators.inference import infer_storable_fields
from wordtide.operators.lookup import lookup
from wordtide.operators.ranking import dedupe_by_key
from wordtide.operators.supplements import (
    DOC_ID,
    cast_anchor,
    parse_anchored_records,
    infer_column_name,
)
from wordtide.plans.layout import (
    REGISTRY_TABLE,
    get_bridge_table_name,
    dictionary_table,
    register_fields,
    to_report_tables,
    stored_fields,
)
from wordtide.plans.metadata import refresh_category_counts, encode_fields, flatten
from wordtide.runtime import materialize
from wordtide.sources.catalog import parse_json_lines
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import Store
from wordtide.tables import get_supplement_table_name

FILENAME = Field("filename", HIDDEN)


def import_tsv_supplement(
    store: Store,
    name: str,
    records: DataFrame,
    anchor: str | None = None,
    fields: Sequence[Field] | None = None,
) -> None:
    """Import records from TSV files with headers. The anchor (join key) defaults to the first column.

    Empty input has no header to infer the anchor from, so it is a no-op unless ``anchor`` is given.
    """
    if anchor is None and records.isEmpty():
        return
    anchor = anchor or infer_column_name(records, 0)
    parsed_df = materialize(parse_anchored_records(records, anchor))
    has_anchor = named(anchor).isNotNull()
    errors_df = parsed_df.where(~has_anchor).select(
        "line_no", lit(f"no_{anchor}").alias("status")
    )
    add_supplement(
        store, name, ReadResult(parsed_df.where(has_anchor), errors_df), anchor, fields
    )


def import_json_supplement(
    store: Store,
    name: str,
    lines_df: DataFrame,
    anchor: str,
    fields: Sequence[Field] | None = None,
) -> None:
    """Import a supplement from JSON Lines. Fields may contain arrays."""
    add_supplement(store, name, parse_json_lines(lines_df, anchor), anchor, fields)


def add_supplement(
    store: Store,
    name: str,
    records: ReadResult,
    anchor: str,
    fields: Sequence[Field] | None = None,
) -> None:
    """Store the first record per anchor value, with bridge tables and dictionaries for its fields.

    The anchor is the join key: ``filename``, ``doc_id`` or a registered field, which may belong to
    another supplement. Records for unknown documents or categories are dropped and reported.
    Duplicate anchors are also reported. If ``fields`` is omitted, it is inferred from the records.
    """
    table = get_supplement_table_name(name)
    anchor_field = _resolve_anchor_field(store, anchor, table)
    if fields is None:
        fields = infer_storable_fields(records.rows, anchor)
    canonical_df = _canonicalize_anchors(store, records.rows, anchor_field)
    deduped_df = dedupe_by_key(canonical_df, anchor, keep="first", count_as="_lines")
    checked_df = materialize(_look_up_anchors(store, deduped_df, anchor_field))

    stored_anchor = "doc_id" if anchor_field == FILENAME else anchor
    valid_df = project_catalog(checked_df.where("_known"), fields, stored_anchor)
    status = when(~col("_known"), "unknown").when(col("_lines") > 1, "repeated")
    anchor_issues_df = checked_df.select(
        col("_spelling").alias("anchor"),
        status.alias("status"),
        col("_lines").alias("lines"),
    ).dropna(subset="status")
    with store.transaction():
        register_fields(store, table, stored_anchor, expand_derived_fields(fields))
        store.replace(
            flatten(valid_df, expand_derived_fields(fields), table, stored_anchor)
            | to_report_tables(
                **{
                    f"{name}_anchors": anchor_issues_df,
                    f"{name}_bad_lines": records.faults,
                }
            )
        )
        refresh_category_counts(store, table)
        encode_fields(store, table)


def add_tags(
    store: Store, records: DataFrame, anchor: str | None = None, name: str | None = None
) -> None:
    """Import a many-to-many categorical field from TSV records of anchor and label.

    ``anchor`` (usually ``doc_id``) and the new field's ``name`` default to the header's column names.
    Duplicate pairs are kept. Lines with an invalid or unknown anchor, or no label, are reported.
    Empty input has no header to infer names from, so it is a no-op unless both names are given.
    """
    if not (anchor and name) and records.isEmpty():
        return
    anchor = anchor or infer_column_name(records, 0)
    name = name or infer_column_name(records, 1)
    owner = get_supplement_table_name(name)
    label_field = Field(name)
    anchor_field = _resolve_anchor_field(store, anchor, owner)
    parsed_df = _canonicalize_anchors(
        store, parse_anchored_records(records, anchor), anchor_field
    )
    pairs_df = parsed_df.select(
        "line_no", anchor_field.column, extract_typed_value(label_field)
    )
    status = (
        when(anchor_field.column.isNull(), "bad_anchor")
        .when(~col("_known"), "unknown_anchor")
        .when(label_field.column.isNull(), "no_label")
    )
    joined_df = _look_up_anchors(store, pairs_df, anchor_field)
    checked_df = materialize(joined_df.withColumn("_status", status))

    stored_anchor = DOC_ID if anchor_field == FILENAME else anchor_field
    bridge_df = checked_df.where("_status is null").select(
        "line_no", stored_anchor.column, label_field.column
    )
    errors_df = checked_df.where("_status is not null").select(
        "line_no", col("_spelling").alias("anchor"), col("_status").alias("status")
    )
    with store.transaction():
        register_fields(store, owner, stored_anchor.name, [Field(name, unique=False)])
        store.replace(
            {get_bridge_table_name(name): bridge_df}
            | to_report_tables(**{f"{name}_bad_lines": errors_df})
        )
        refresh_category_counts(store, owner)
        encode_fields(store, owner)


def _resolve_anchor_field(store: Store, anchor: str, owner: str) -> Field:
    """Resolve the anchor among the fields that do not themselves depend on the ``owner`` table."""
    entries = {entry.field.name: entry for entry in stored_fields(store)}
    current_anchor = anchor
    while current_anchor in entries and entries[current_anchor].owner != owner:
        current_anchor = entries[current_anchor].anchor
    if current_anchor not in ("filename", "doc_id"):
        raise ValueError(
            f"The anchor {anchor!r} is not a registered field outside {owner}"
        )
    return {"filename": FILENAME, "doc_id": DOC_ID}.get(anchor) or entries[anchor].field


def _canonicalize_anchors(store: Store, df: DataFrame, anchor: Field) -> DataFrame:
    """Map each spelling of a merged category to its canonical label."""
    if not anchor.collation:
        return df
    labels_df = get_category_labels(store.read(dictionary_table(anchor.name)), anchor)
    return canonicalize_spellings(df, labels_df, anchor.name, anchor.collation)


def _look_up_anchors(store: Store, df: DataFrame, anchor: Field) -> DataFrame:
    """Cast the anchor, and add ``_spelling`` (its uncast value) and ``_known`` (found in the index)."""
    df = df.withColumns({"_spelling": anchor.column, anchor.name: cast_anchor(anchor)})
    if anchor in (FILENAME, DOC_ID):
        known_keys_df = store.read(REGISTRY_TABLE).select(*{"doc_id", anchor.name})
    elif anchor.is_categorical:
        dictionary_df = store.read(dictionary_table(anchor.name))
        known_keys_df = dictionary_df.select(col("field_value").alias(anchor.name))
    else:
        return df.withColumn("_known", anchor.column.isNotNull())
    joined_df = lookup(
        df, known_keys_df.withColumn("_known", lit(True)), anchor.name, "left"
    )
    return joined_df.withColumn("_known", col("_known").isNotNull())
