"""Jobs that build and update the stored word list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from wordtide.operators.audit import refuse_repeats
from wordtide.operators.vocabulary import (
    build_vocabulary,
    stem_vocabulary,
    update_vocabulary,
    word_counts,
)
from wordtide.plans.layout import (
    HIGHEST_WORD_ID,
    WORDS,
    IndexSettings,
    has_counts,
    read_or_empty,
)
from wordtide.plans.lexicon import update_lexicon
from wordtide.runtime import run_in_parallel, materialize
from wordtide.sources.store import PARQUET, Store


def import_word_list(
    store: Store, words: DataFrame, file_format: str = PARQUET
) -> None:
    """Import a precomputed ``(word_id, word, uses)`` list, avoiding a scan of the texts."""
    _require_no_counts(store)
    refuse_repeats(words, "word_id", "word")
    replace_words(store, words.select("word_id", "word", "uses"), file_format)


def build_word_list(
    store: Store, documents: DataFrame, file_format: str = PARQUET
) -> None:
    """Build a ranked word list from tokenized documents, atomically replacing any existing one."""
    _require_no_counts(store)
    words = build_vocabulary(word_counts(documents), IndexSettings.of(store).max_words)
    replace_words(store, words, file_format)


def replace_words(store: Store, words: DataFrame, file_format: str = PARQUET) -> None:
    """Overwrite the word list and update its lookup tables in a single transaction."""
    with store.transaction():
        store.replace({WORDS: words}, file_format)
        update_lexicon(store)


def highest_word_id(store: Store) -> int:
    """Return the highest word id ever assigned, or 0 if there is none."""
    max_id = greatest(F.max("word_id"), lit(store.get(HIGHEST_WORD_ID)))
    return read_or_empty(store, WORDS).agg(zeroifnull(max_id)).first()[0]


def word_list_is_full(store: Store) -> bool:
    """Return whether the word list has reached ``max_words``.

    A full list accepts no new words or count updates, so callers can skip counting words for it.
    """
    return (
        store.has(WORDS)
        and store.read(WORDS).count() >= IndexSettings.of(store).max_words
    )


def update_word_list(
    store: Store, documents: DataFrame, file_format: str = PARQUET
) -> None:
    """Upsert word counts from tokenized documents into the word list, creating it if needed.

    Existing word ids are preserved, and the list is replaced atomically.
    """
    _store_counts(store, word_counts(documents), file_format)


def add_to_word_list(store: Store, added: DataFrame, removed: DataFrame) -> None:
    """Apply the word count deltas of added and removed tokenized documents to the word list."""
    deltas = word_counts(added).union(
        word_counts(removed).withColumn("uses", -col("uses"))
    )
    by_word = deltas.union(read_or_empty(store, WORDS).select("word", "uses")).groupBy(
        "word"
    )
    _store_counts(
        store, by_word.agg(F.sum("uses").alias("uses")).where("uses > 0"), PARQUET
    )


def _store_counts(store: Store, counts: DataFrame, file_format: str) -> None:
    existing = read_or_empty(store, WORDS)
    check_unique = partial(refuse_repeats, existing, "word_id", "word")
    _, counts = run_in_parallel(
        store.spark, [check_unique, partial(materialize, counts)]
    )
    max_words = IndexSettings.of(store).max_words
    words = update_vocabulary(existing, counts, max_words, store.get(HIGHEST_WORD_ID))
    if "stem" in existing.columns:
        replace_words(store, stem_vocabulary(words))
    else:
        replace_words(store, words, file_format)


def add_stems(store: Store) -> None:
    """Add a ``stem`` column to the stored word table. Later updates keep it populated."""
    store.replace({WORDS: stem_vocabulary(store.read(WORDS))})


def _require_no_counts(store: Store) -> None:
    if has_counts(store):
        raise ValueError(
            f"The counts in {store.folder} depend on its word ids; update the list"
        )
