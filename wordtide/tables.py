"""Names and bucket keys of the index tables that are bucketed for lookup by key."""

from __future__ import annotations

from collections.abc import Collection

REGISTRY_TABLE = "id_registry"
FINISHED_KEYS_TABLE = "finished_keys"
CATALOG_TABLE = "catalog"
# Tokenized texts that arrived before their catalog record.
WAITING_TEXTS_TABLE = "waiting_texts"
DOC_LENGTHS_TABLE = "doc_lengths"
# Forward index: copies of the unigram counts and positions, ordered by document instead of word.
DOCUMENT_WORDS_TABLE = "document_words"
DOCUMENT_POSITIONS_TABLE = "document_positions"
# The vocabulary keyed by lowercase form, and its searchable words by character-deletion variant.
WORD_FORMS_TABLE = "word_forms"
WORD_VARIANTS_TABLE = "word_variants"

_BUCKET_KEYS = {
    REGISTRY_TABLE: "filename",
    FINISHED_KEYS_TABLE: "filename",
    CATALOG_TABLE: "filename",
    WAITING_TEXTS_TABLE: "filename",
    DOC_LENGTHS_TABLE: "doc_id",
    DOCUMENT_WORDS_TABLE: "doc_id",
    DOCUMENT_POSITIONS_TABLE: "doc_id",
    WORD_FORMS_TABLE: "lowercase",
    WORD_VARIANTS_TABLE: "variant",
}


def get_bridge_table_name(field: str) -> str:
    return f"bridge_{field}"


def get_supplement_table_name(name: str) -> str:
    return f"supplement_{name}"


def encoded_table(table: str) -> str:
    """Return the name of the narrow, dictionary-encoded copy of a catalog, supplement or bridge."""
    return f"encoded_{table}"


def get_bucket_key(table: str, columns: Collection[str]) -> str | None:
    """Return the table's bucket column, if any. Side tables use ``doc_id`` when they have it."""
    is_side_table = table.startswith(
        (get_bridge_table_name(""), get_supplement_table_name(""), encoded_table(""))
    )
    key = "doc_id" if is_side_table else _BUCKET_KEYS.get(table)
    return key if key in columns else None
