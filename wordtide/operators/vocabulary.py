"""Vocabulary operators: count words, assign word ids, and encode or decode tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from wordtide.fields import named
from wordtide.functions.stems import stem
from wordtide.operators.lookup import fits_broadcast, lookup
from wordtide.operators.ranking import add_row_numbers
from wordtide.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Default vocabulary size, and the length and id limits for searchable words.
MAX_WORDS = 1_000_000
MAX_SEARCHABLE_LENGTH = 30
MAX_SEARCHABLE_ID = 1_500_000


def word_counts(documents: DataFrame) -> DataFrame:
    """Return ``(word, uses)`` for tokenized documents. Counting is case- and accent-sensitive."""
    words = documents.select(explode("tokens").alias("word"))
    return words.groupBy("word").agg(count("*").alias("uses"))


def build_vocabulary(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Assign ids from 1 to the top ``max_words`` words, breaking ties by descending byte order."""
    ranked = add_row_numbers(counts, [desc("uses"), desc("word")], "word_id")
    return ranked.where(col("word_id") <= max_words).select("word_id", "word", "uses")


def update_vocabulary(
    vocab: DataFrame,
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    reserved_id: int | None = None,
) -> DataFrame:
    """Merge new counts into a vocabulary, preserving existing ids so stored counts stay valid.

    Existing words get their new count, or 0 if absent from ``counts``. The most frequent new words
    fill the remaining capacity, with ids above both the current maximum and ``reserved_id``. A full
    vocabulary is returned unchanged. ``counts`` is read twice.
    """
    max_id_expr = greatest(F.max("word_id"), lit(reserved_id))
    [(size, max_id)] = vocab.agg(count("*"), max_id_expr).collect()
    if max_id is None:
        return build_vocabulary(counts, max_words)
    if size >= max_words:
        return vocab.select("word_id", "word", "uses")
    updated = (
        vocab.select("word_id", "word").join(counts, "word", "left").fillna({"uses": 0})
    )
    new_words = build_vocabulary(
        counts.join(vocab, "word", "left_anti"), max_words - size
    )
    return new_words.withColumn("word_id", col("word_id") + max_id).unionByName(updated)


def build_lexicon(
    vocab: DataFrame,
    max_length: int = MAX_SEARCHABLE_LENGTH,
    max_id: int = MAX_SEARCHABLE_ID,
) -> DataFrame:
    """Return ``(word_id, word, lowercase)`` for words within the searchable length and id limits."""
    searchable = vocab.where(
        (length("word") <= max_length) & (col("word_id") <= max_id)
    )
    return searchable.select("word_id", "word", lower("word").alias("lowercase"))


def stem_vocabulary(vocab: DataFrame) -> DataFrame:
    """Add a ``stem`` column, which is null for numbers, punctuation and accented words."""
    return vocab.withColumn("stem", stem(col("word")))


def decode_word_ids(
    counts: DataFrame, vocab: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the word ids in ``columns`` with the corresponding words."""
    id_to_word = vocab.select("word_id", "word")
    decoded = counts
    can_broadcast = fits_broadcast(id_to_word)
    for column in columns:
        encoded = decoded.withColumnRenamed(column, "_id")
        labels = id_to_word.toDF("_id", column)
        decoded = lookup(encoded, labels, "_id", "left", small=can_broadcast).drop(
            "_id"
        )
    return decoded.select(*map(named, counts.columns))


def encode_tokens(
    documents: DataFrame, vocab: DataFrame, key: str, to: str = "word_id"
) -> DataFrame:
    """Map each element of ``tokens`` to its value in the vocabulary column ``to``.

    Out-of-vocabulary tokens become null and keep their position, so their neighbours never form a
    false n-gram. A small vocabulary is broadcast, which avoids exploding the documents. Otherwise
    the tokens are exploded, joined, and regrouped by the unique document column ``key``.
    """
    mapping = vocab.select("word", col(to).alias("translation"))
    other_cols = [named(name) for name in documents.columns if name != "tokens"]
    documents = documents.select(
        *other_cols, coalesce("tokens", array()).alias("tokens")
    )
    if fits_broadcast(mapping):
        return _encode_with_arrow(documents, mapping)
    return _encode_with_join(documents, mapping, key)


def _encode_with_arrow(documents: DataFrame, mapping: DataFrame) -> DataFrame:
    mapping_bc = documents.sparkSession.sparkContext.broadcast(mapping.toArrow())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = (column.combine_chunks() for column in mapping_bc.value.columns)
        for batch in batches:
            *other_cols, tokens = batch.columns
            mapped_values = values.take(pc.index_in(tokens.values, words))
            encoded = pa.ListArray.from_arrays(tokens.offsets, mapped_values)
            yield pa.record_batch([*other_cols, encoded], names=batch.schema.names)

    encoded_type = ArrayType(mapping.schema["translation"].dataType)
    schema = StructType(
        [*documents.schema.fields[:-1], StructField("tokens", encoded_type)]
    )
    return documents.mapInArrow(encode_batches, schema)


def _encode_with_join(documents: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    tokens = documents.select(key, posexplode("tokens").alias("pos", "word"))
    sorted_tokens = sort_array(collect_list(struct("pos", "translation")))
    encoded = (
        lookup(tokens, mapping, "word", "left", small=False)
        .groupBy(key)
        .agg(sorted_tokens["translation"].alias("tokens"))
    )
    joined = documents.drop("tokens").join(encoded, key, "left")
    return joined.withColumn("tokens", coalesce("tokens", array()))
