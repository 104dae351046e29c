"""Corpus word counts maintained incrementally from a stream of new and updated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sha2, struct, unhex

from wordtide.functions.expressions import MAX_PUSHDOWN_IDS, isin_bulk
from wordtide.functions.tokens import tokenize
from wordtide.operators.documents import latest_texts, make_batch_key_filter
from wordtide.operators.ngrams import ngram_counts
from wordtide.operators.ranking import dedupe_by_key
from wordtide.runtime import materialize
from wordtide.sources.store import Store
from wordtide.streaming.inbox import Inbox, append_to_log

WORD_COUNTS_TABLE = "live_word_counts"
VERSIONS_TABLE = "live_text_versions"

_VERSION_SCHEMA = "filename string, line_no bigint, digest binary, batch bigint"


def stream_word_counts(
    store: Store, texts: DataFrame, mode: str = "words"
) -> DataFrame:
    """Merge newly arrived texts into the stored ``(word, uses, texts)`` counts and return them.

    Texts are upserted by filename, and the highest ``line_no`` wins regardless of arrival order.
    The replaced text's counts are subtracted, and words that drop to zero are removed. A narrow
    version table records the staged batch of each current text, which is reread only when an
    update changes its content.
    """
    inbox = Inbox(
        store, "word_counts", texts.select("line_no", "filename", "text").dropna()
    )
    for batch_id in inbox.land():
        with inbox.merging(batch_id) as rows:
            _merge_batch(
                store,
                inbox,
                latest_texts(rows).withColumn("batch", lit(batch_id)),
                mode,
            )
    return _read_stored_counts(store)


def _merge_batch(store: Store, inbox: Inbox, latest: DataFrame, mode: str) -> None:
    versions = store.read(VERSIONS_TABLE, _VERSION_SCHEMA)
    existing = _get_latest_versions(make_batch_key_filter(latest)(versions)).select(
        "filename", struct("*").alias("old")
    )
    upserts = materialize(
        latest.join(existing, "filename", "left")
        .where(col("old").isNull() | (col("line_no") > col("old.line_no")))
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    changed = upserts.where(~col("digest").eqNullSafe(col("old.digest")))
    replaced = _read_staged_texts(
        inbox, changed.where(col("old").isNotNull()).select("old.*")
    )

    added = changed.select(lit(1).alias("sign"), "text")
    signed_texts = added.union(replaced.select(lit(-1), "text"))
    counts = ngram_counts(
        signed_texts.select("sign", tokenize("text", mode).alias("tokens")), [1]
    )
    deltas = counts.select(
        col("w1").alias("word"),
        (col("sign") * col("uses")).alias("uses"),
        col("sign").alias("texts"),
    )
    merged = (
        deltas.unionByName(_read_stored_counts(store))
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
    )
    store.replace({WORD_COUNTS_TABLE: merged.where(col("uses") > 0)})
    append_to_log(
        store, VERSIONS_TABLE, upserts.to(versions.schema), fold=_get_latest_versions
    )


def _read_staged_texts(inbox: Inbox, versions: DataFrame) -> DataFrame:
    """Read the given text versions from staged batches, using predicate pushdown for small sets."""
    [(batch_ids,)] = versions.agg(collect_set("batch")).collect()
    staged = inbox.rows_of(batch_ids)
    line_numbers = [version.line_no for version in versions.take(MAX_PUSHDOWN_IDS + 1)]
    if len(line_numbers) <= MAX_PUSHDOWN_IDS:
        staged = staged.where(isin_bulk("line_no", line_numbers))
    return latest_texts(staged.join(versions, ["filename", "line_no"], "left_semi"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return dedupe_by_key(versions, "filename", keep="last")


def _read_stored_counts(store: Store) -> DataFrame:
    return store.read(WORD_COUNTS_TABLE, "word string, uses bigint, texts bigint")
