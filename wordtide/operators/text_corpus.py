"""A corpus that computes counts directly from raw text, for queries that need no stored index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    when,
)

from wordtide.fields import named
from wordtide.functions.tokens import count_phrase, tokenize
from wordtide.operators.corpus import Corpus, Pattern, Spellings
from wordtide.operators.ngrams import ngram_counts, ngrams, token_windows, word_columns
from wordtide.operators.ranking import add_row_numbers
from wordtide.operators.vocabulary import (
    MAX_WORDS,
    build_vocabulary,
    encode_tokens,
    word_counts,
)
from wordtide.runtime import materialize


@dataclass(frozen=True, eq=False)
class TextCorpus(Corpus):
    """A corpus whose records include their ``tokens``, so counting by a field needs no join.

    Out-of-vocabulary tokens are null.
    """

    key: ClassVar[str] = "filename"
    word_key: ClassVar[str] = "word"

    @classmethod
    def from_texts(
        cls,
        documents: DataFrame,
        records: DataFrame,
        mode: str = "words",
        max_words: int | None = MAX_WORDS,
        keep_tokens: bool = True,
    ) -> TextCorpus:
        """Tokenize ``(filename, text)`` documents and join them to their records.

        Both inputs have one row per filename. Texts without a record only contribute to the
        vocabulary. ``has_text`` flags the records that have a matching text. ``max_words=None``
        disables the vocabulary size limit.

        Materialized tokens take several times the space of the raw text, which only pays off over
        many passes. Without ``keep_tokens``, just the vocabulary is materialized and each query
        rereads the texts.
        """
        tokens = col("tokens")
        tokenized = tokenize("text", mode)
        maybe_materialize = materialize if keep_tokens else lambda df: df
        joined_df = maybe_materialize(
            records.withColumn("_catalogued", lit(True))
            .join(documents.select("filename", "text"), "filename", "full")
            .withColumns({"tokens": tokenized, "has_text": col("text").isNotNull()})
            .drop("text")
        )
        vocabulary = word_counts(
            joined_df if keep_tokens else documents.select(tokenized.alias("tokens"))
        )
        nwords = coalesce(array_size(tokens), lit(0))
        catalog_df = joined_df.where("_catalogued").drop("_catalogued")
        if max_words is not None:
            vocabulary = materialize(vocabulary)
            if vocabulary.count() > max_words:
                vocabulary = build_vocabulary(vocabulary, max_words)
                catalog_df = maybe_materialize(
                    encode_tokens(catalog_df, vocabulary, cls.key, to="word")
                )
                nwords = array_size(array_compact(tokens))
        return cls(
            catalog_df.withColumn("nwords", nwords.cast("long")),
            vocabulary,
            mode,
            links={},
        )

    def in_word_ids(
        self, *fields: str, alphabetical: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Assign word ids; return the encoded ``documents(*fields, "tokens")`` and vocabulary."""
        order = ["word"] if alphabetical else [desc("uses"), "word"]
        vocabulary = add_row_numbers(
            self.words.select("word", "uses"), order, "word_id"
        )
        encoded_corpus = self._with_records(
            encode_tokens(self.records, vocabulary, self.key)
        )
        return encoded_corpus.documents(*fields, "tokens"), vocabulary

    def runs(self, levels: Sequence[int], *fields: str) -> DataFrame:
        windows = token_windows(self.documents(*fields, "tokens"), max(levels))
        null_positions = [
            when(isnull(word_col), n)
            for n, word_col in enumerate(word_columns(max(levels)))
        ]
        longest = coalesce(*null_positions, lit(max(levels))).alias("_longest")
        return (
            windows.groupBy(longest, *map(named, fields))
            .agg(count("*").alias("uses"))
            .withColumn("n", explode(lit(list(levels))))
            .where(col("n") <= col("_longest"))
            .groupBy("n", *map(named, fields))
            .agg(F.sum("uses").alias("uses"))
        )

    def hits(self, phrases: Sequence[Spellings], *fields: str) -> DataFrame:
        hit_counts = [
            coalesce(count_phrase(col("tokens"), phrase), lit(0)) for phrase in phrases
        ]
        return self.with_field("hits", array(*hit_counts)).documents(*fields, "hits")

    def _fitting_counts(self, pattern: Pattern) -> DataFrame:
        word_cols = word_columns(len(pattern))
        ngrams_df = self._coded_uses(len(pattern), self.key)
        for word_col, allowed_words in zip(word_cols, pattern):
            if allowed_words is not None:
                ngrams_df = ngrams_df.where(col(word_col).isin(*allowed_words))
        return ngrams_df.groupBy(self.key, *word_cols).agg(F.sum("uses").alias("uses"))

    def _coded_counts(self, levels: Sequence[int], *fields: str) -> DataFrame:
        return ngram_counts(self.documents(*fields, "tokens"), levels)

    def _gram_counts(self, levels: Sequence[int], *fields: str) -> DataFrame:
        return ngram_counts(self.documents(*fields, "tokens"), levels, as_gram=True)

    def _coded_uses(self, n: int, *fields: str) -> DataFrame:
        return ngrams(self.documents(*fields, "tokens"), n).withColumn("uses", lit(1))

    def _is_list(self, field: str) -> bool:
        """Exclude ``tokens`` and ``hits``, which are arrays but must not be exploded."""
        return field not in ("tokens", "hits") and super()._is_list(field)
