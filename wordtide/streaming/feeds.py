"""Streaming aggregation of daily volume and out-of-vocabulary token counts per feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from wordtide.functions.tokens import tokenize
from wordtide.operators.lookup import lookup
from wordtide.plans.layout import WORDS, IndexSettings, to_report_tables
from wordtide.sources.store import Store
from wordtide.streaming.inbox import Inbox, append_to_log

FEED_VOLUME_TABLE = "feed_volume"

_DAILY_KEY_COLUMNS = ("feed", "sent_on")
_COUNT_COLUMNS = ("sent_rows", "incomplete", "tokens", "unknown_tokens")
_SCHEMA = "feed string, sent_on date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


def stream_feed_volume(store: Store, texts: DataFrame) -> DataFrame:
    """Add newly arrived rows to each feed's daily totals and return the updated totals.

    Rows are aggregated by event date however late they arrive, so there is no watermark. Rows
    without a timestamp go to a report table. Tokens are checked against the stored vocabulary.
    """
    stream = texts.select(
        "line_no",
        "feed",
        col("sent_at").cast("date").alias("sent_on"),
        "filename",
        "text",
    )
    Inbox(store, "feeds", stream).drain(partial(_merge_batch, store))
    return _aggregate_daily_totals(store.read(FEED_VOLUME_TABLE, _SCHEMA))


def _merge_batch(store: Store, rows: DataFrame) -> None:
    is_complete = col("filename").isNotNull() & col("text").isNotNull()
    token_array = when(is_complete, tokenize("text", IndexSettings.of(store).mode))
    tokens = rows.dropna(subset="sent_on").select(
        *_DAILY_KEY_COLUMNS,
        is_complete.alias("complete"),
        posexplode_outer(token_array).alias("pos", "word"),
    )
    is_first_position = coalesce("pos", lit(0)) == 0
    changes = (
        lookup(tokens, store.read(WORDS).select("word", "word_id"), "word", "left")
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(
            count_if(is_first_position).alias("sent_rows"),
            count_if(~col("complete")).alias("incomplete"),
            count("word").alias("tokens"),
            (count("word") - count("word_id")).alias("unknown_tokens"),
        )
    )
    append_to_log(store, FEED_VOLUME_TABLE, changes, fold=_aggregate_daily_totals)
    store.append(
        to_report_tables(
            unstamped_texts=rows.where(col("sent_on").isNull()).drop("sent_on")
        )
    )


def _aggregate_daily_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
