"""Incremental yearly trend for one word, computed from separate text and record streams."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, lit

from wordtide.functions.dates import YEAR, parse_partial_date, time_bucket
from wordtide.functions.expressions import per_million
from wordtide.functions.tokens import count_phrase
from wordtide.operators.documents import make_batch_key_filter, tokenize_documents
from wordtide.operators.ranking import dedupe_by_key
from wordtide.operators.vocabulary import encode_tokens
from wordtide.plans.layout import WORDS, IndexSettings
from wordtide.runtime import materialize
from wordtide.sources.store import Store
from wordtide.streaming.inbox import Inbox

TREND_TABLE = "live_trend"
SEEN_TEXTS_TABLE = "live_trend_texts"
SEEN_RECORDS_TABLE = "live_trend_records"

_SCHEMAS = {
    TREND_TABLE: "year bigint, texts bigint, nwords bigint, hits bigint",
    SEEN_TEXTS_TABLE: "filename string, nwords bigint, hits bigint",
    SEEN_RECORDS_TABLE: "filename string, year bigint",
}


def stream_word_trend(
    store: Store, texts: DataFrame, records: DataFrame, word: str, date_field: str
) -> DataFrame:
    """Merge new rows from both streams and return ``(year, texts, nwords, hits, per_million)``.

    The first text and first record per filename are counted once both have arrived. The earlier
    one is buffered in a state table with no expiry, reduced to the values the trend needs.
    """
    tracked_word = store.get("live_trend_word", word)
    if tracked_word != word:
        raise ValueError(f"{store.folder} follows the word {tracked_word!r}")
    store.set("live_trend_word", word)

    year = time_bucket(parse_partial_date(col(date_field).cast("string")), YEAR)
    record_years = records.dropna(subset="filename").select(
        "line_no", "filename", year.alias("year")
    )
    text_inbox = Inbox(
        store, SEEN_TEXTS_TABLE, texts.select("line_no", "filename", "text").dropna()
    )
    record_inbox = Inbox(store, SEEN_RECORDS_TABLE, record_years)
    for text_batch, record_batch in zip_longest(text_inbox.land(), record_inbox.land()):
        if text_batch:
            with text_inbox.merging(text_batch) as rows:
                text_counts = _count_words_and_hits(
                    store, _filter_unseen_rows(store, rows, SEEN_TEXTS_TABLE), word
                )
                _merge_matched_arrivals(
                    store, text_counts, SEEN_TEXTS_TABLE, SEEN_RECORDS_TABLE
                )
        if record_batch:
            with record_inbox.merging(record_batch) as rows:
                new_records = _filter_unseen_rows(store, rows, SEEN_RECORDS_TABLE)
                _merge_matched_arrivals(
                    store, new_records, SEEN_RECORDS_TABLE, SEEN_TEXTS_TABLE
                )
    return _read_table(store, TREND_TABLE).withColumn(
        "per_million", per_million("hits", "nwords")
    )


def _filter_unseen_rows(store: Store, rows: DataFrame, seen_table: str) -> DataFrame:
    deduped = dedupe_by_key(rows, "filename", keep="first").drop("line_no")
    return deduped.join(
        make_batch_key_filter(rows)(_read_table(store, seen_table)),
        "filename",
        "left_anti",
    )


def _count_words_and_hits(store: Store, texts: DataFrame, word: str) -> DataFrame:
    documents = tokenize_documents(texts, mode=IndexSettings.of(store).mode)
    return encode_tokens(documents, store.read(WORDS), "filename", to="word").select(
        "filename",
        array_size(array_compact("tokens")).cast("long").alias("nwords"),
        count_phrase(col("tokens"), [{word}]).alias("hits"),
    )


def _merge_matched_arrivals(
    store: Store, new_rows: DataFrame, state_table: str, other_state_table: str
) -> None:
    """Join new rows to the other stream's state and add the matches to the trend.

    Each pair is counted exactly once, when its second row arrives.
    """
    new_rows = materialize(new_rows)
    matched = new_rows.join(
        make_batch_key_filter(new_rows)(_read_table(store, other_state_table)),
        "filename",
    )
    deltas = matched.drop("filename").withColumn("texts", lit(1))
    sums = [F.sum(name).alias(name) for name in ("texts", "nwords", "hits")]
    store.replace(
        {
            TREND_TABLE: deltas.unionByName(_read_table(store, TREND_TABLE))
            .groupBy("year")
            .agg(*sums)
        }
    )
    store.append({state_table: new_rows})


def _read_table(store: Store, table: str) -> DataFrame:
    return store.read(table, _SCHEMAS[table])
