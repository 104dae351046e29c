"""Speech metrics from phonetic transcripts: speaking rate, pauses and vowel distribution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    substring,
    try_divide,
)

from wordtide.functions.tokens import starts_with_letter, tokenize

# Phoneme token that marks a pause. Laughter and noise are also transcribed in braces.
PAUSE_TOKEN = "SP}"

_VOWEL_TOKEN_PATTERN = r"(?U)\A[A-Z]{2}[012]\W?\z"


def is_sound(token: Column) -> Column:
    """Return whether a token is a speech sound rather than a pause, laughter or noise."""
    return ~token.endswith("}")


def compute_speaker_profiles(
    records: DataFrame, texts: DataFrame, phones: DataFrame
) -> DataFrame:
    """Compute words per minute and pauses per word for each speaker.

    ``records`` has ``(filename, speaker, duration)``, with duration in seconds; ``texts`` and
    ``phones`` have ``(filename, text)``. Only recordings with a positive duration and both
    transcripts are included.
    """

    def count_matching(
        tokens: Column | str, predicate: Callable[[Column], Column]
    ) -> Column:
        return array_size(F.filter(tokens, predicate))

    phone_counts = phones.select(
        "filename", tokenize("text", "phonemes").alias("tokens")
    ).select(
        "filename",
        count_matching("tokens", lambda token: token == PAUSE_TOKEN).alias("pauses"),
        count_matching("tokens", is_sound).alias("phones"),
    )
    valid_records = records.where(col("duration") > 0).select(
        "filename", "speaker", "duration"
    )
    recordings = valid_records.join(phone_counts, "filename").join(
        texts.select("filename", "text"), "filename"
    )
    totals = recordings.groupBy("speaker").agg(
        count("*").alias("texts"),
        F.sum("duration").cast("double").alias("seconds"),
        F.sum(count_matching(tokenize("text"), starts_with_letter)).alias("words"),
        F.sum("pauses").alias("pauses"),
        F.sum("phones").alias("phones"),
    )
    return totals.withColumns(
        {
            "words_per_minute": 60 * col("words") / col("seconds"),
            "pauses_per_word": try_divide("pauses", "words"),
        }
    )


def compute_vowel_shares(records: DataFrame, phones: DataFrame, by: str) -> DataFrame:
    """Compute the vowel distribution for each group of ``(filename, speaker, <by>)`` records.

    Returns ``(<by>, stress, vowel, uses, speakers, share)``. Shares sum to 1 within each group and
    stress level.
    """
    tokens = (
        phones.select("filename", "text")
        .join(records.select("filename", "speaker", by), "filename")
        .select(by, "speaker", explode(tokenize("text", "phonemes")).alias("token"))
    )
    vowels = tokens.where(col("token").rlike(_VOWEL_TOKEN_PATTERN)).groupBy(
        by,
        substring("token", 3, 1).cast("int").alias("stress"),
        substring("token", 1, 2).alias("vowel"),
    )
    counts = vowels.agg(
        count("*").alias("uses"), count_distinct("speaker").alias("speakers")
    )
    total_uses = F.sum("uses").over(Window.partitionBy(by, "stress"))
    return counts.withColumn("share", col("uses") / total_uses)
