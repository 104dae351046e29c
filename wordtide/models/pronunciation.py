"""Alignment of word and phonetic transcripts, to count pronunciations and following pauses.

Phonetic transcripts have no word boundaries, and no pronunciation dictionary is used. Instead, the
model learns which phones are associated with a word's first and last letter, bootstrapping from the
first and last word of each recording. That is enough to split the recordings into short segments,
which are aligned as independent rows. Each alignment pass provides better training data for the
next.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    xxhash64,
    zeroifnull,
)

from wordtide.functions.expressions import total
from wordtide.functions.tokens import tokenize
from wordtide.models.alignment import align_word_ends
from wordtide.models.anchors import cut_into_pieces, find_anchors, find_reliable_letters
from wordtide.operators.lookup import lookup
from wordtide.runtime import materialize, shuffle_partitions
from wordtide.studies.speech import PAUSE_TOKEN, is_sound

# A spoken word is a run of letters, including contractions.
_SPOKEN_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+(?:['’]\p{L}++)*+"

_TOKENS_PER_BLOCK = 50_000
_ALIGNED_SCHEMA = "words array<string>, tokens array<string>, ends array<int>"


def word_pronunciation_table(
    texts: DataFrame, phones: DataFrame, num_passes: int = 2
) -> DataFrame:
    """Return ``(word, pronunciation, uses, pauses_after, share)`` from ``(filename, text)`` tables.

    Words are lowercased, and each word's shares sum to 1. The pronunciation is null if the phonetic
    transcript has no phones for the word, for example because it is truncated. Every word of a
    recording with both transcripts is counted, and the cost is linear in transcript length.
    """
    recordings = materialize(join_recordings(texts, phones))
    anchors = find_anchors(
        recordings,
        find_reliable_letters(_count_pairings(_collapse_to_single_word(recordings))),
    )
    segments = _assign_blocks(cut_into_pieces(recordings, anchors), recordings)
    word_phones = _collapse_to_single_word(segments)
    for _ in range(num_passes):
        word_phones = materialize(
            _align_segments(segments, *_learn_affinities(word_phones))
        )

    pronunciation = nullif(array_join("sounds", " "), lit("")).alias("pronunciation")
    counts = materialize(
        word_phones.groupBy("word", pronunciation).agg(
            count("*").alias("uses"), count_if("pause_follows").alias("pauses_after")
        )
    )
    totals = counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    shares = lookup(counts, totals, "word").withColumn(
        "share", col("uses") / col("word_uses")
    )
    return shares.drop("word_uses")


def join_recordings(texts: DataFrame, phones: DataFrame) -> DataFrame:
    """Join two tables with one transcript per filename into ``(filename, words, tokens)``."""
    cleaned_phones = regexp_replace(upper("text"), r"(?U)[^\w}]", " ")
    word_transcripts = texts.select("filename", col("text").alias("wording"))
    return word_transcripts.join(phones.select("filename", "text"), "filename").select(
        "filename",
        regexp_extract_all(lower("wording"), lit(_SPOKEN_WORD_PATTERN), 0).alias(
            "words"
        ),
        tokenize(cleaned_phones, "phonemes").alias("tokens"),
    )


def _assign_blocks(pieces: DataFrame, recordings: DataFrame) -> DataFrame:
    """Hash segments into evenly sized blocks, so that a long recording is spread across tasks."""
    [(total_size,)] = recordings.agg(total(size("words") + size("tokens"))).collect()
    block_id = pmod(
        xxhash64("filename", "word", "token"), lit(total_size // _TOKENS_PER_BLOCK + 1)
    )
    return materialize(
        pieces.select(block_id.alias("block"), "words", "tokens", "anchored")
    )


def _collapse_to_single_word(spans: DataFrame) -> DataFrame:
    """Concatenate each row's words into one, returning ``(word, sounds)``.

    Even without an alignment, the first and last letter can be paired with the first and last phone.
    """
    phones = F.filter("tokens", is_sound).alias("sounds")
    return spans.select(array_join("words", "").alias("word"), phones)


def _drop_empty_evidence(word_phones: DataFrame) -> DataFrame:
    return word_phones.where((length("word") > 0) & (size("sounds") > 0))


def _count_pairings(word_phones: DataFrame) -> DataFrame:
    """Count the letter-phone pairs at each ``end`` of ``(word, sounds)`` rows."""
    end_structs = [
        struct(
            lit(end).alias("end"),
            substring("word", end, 1).alias("letter"),
            try_element_at("sounds", lit(end)).alias("sound"),
        )
        for end in (1, -1)
    ]
    pairs = _drop_empty_evidence(word_phones).select(inline(array(*end_structs)))
    return pairs.groupBy("end", "letter", "sound").count()


def _learn_affinities(word_phones: DataFrame) -> tuple[DataFrame, float]:
    """Estimate letter-phone affinities (PMI) and phones per letter from ``(word, sounds)`` rows."""
    [(phones_per_letter,)] = (
        _drop_empty_evidence(word_phones)
        .agg(F.sum(size("sounds")) / F.sum(length("word")))
        .collect()
    )
    pairings = counts = materialize(_count_pairings(word_phones))
    for total_col, keys in {
        "all": [],
        "with_letter": ["letter"],
        "with_sound": ["sound"],
    }.items():
        totals = counts.groupBy("end", *keys).agg(F.sum("count").alias(total_col))
        pairings = pairings.join(totals, ["end", *keys])
    affinity = log(col("count") / col("with_letter") * col("all") / col("with_sound"))
    return (
        pairings.select("end", "letter", "sound", affinity.alias("affinity")),
        phones_per_letter or 1.0,
    )


def _align_segments(
    pieces: DataFrame, affinities: DataFrame, phones_per_letter: float
) -> DataFrame:
    """Return ``(word, sounds, pause_follows)`` for every spoken word.

    Each block of segments is cogrouped with the affinities of the phones it contains.
    """

    def align_block(block: pa.Table, block_affinities: pa.Table) -> pa.Table:
        return align_word_ends(block, block_affinities, phones_per_letter).select(
            ["words", "tokens", "ends"]
        )

    def build_word_struct(word: Column, index: Column) -> Column:
        start = zeroifnull(get("ends", index - 1))
        end = get("ends", index)
        phones = F.filter(F.slice("tokens", start + 1, end - start), is_sound)
        pause_follows = (end > start) & get("tokens", end).eqNullSafe(PAUSE_TOKEN)
        return struct(
            word.alias("word"),
            phones.alias("sounds"),
            pause_follows.alias("pause_follows"),
        )

    block_phones = pieces.select(
        "block", explode(array_distinct("tokens")).alias("sound")
    )
    affinities_by_block = (
        block_phones.distinct()
        .join(affinities, "sound")
        .withColumnRenamed("block", "for_block")
    )
    num_partitions = shuffle_partitions(pieces.sparkSession)
    blocks = pieces.repartition(num_partitions, "block").groupBy("block")
    blocks = blocks.cogroup(
        affinities_by_block.repartition(num_partitions, "for_block").groupBy(
            "for_block"
        )
    )
    aligned = blocks.applyInArrow(align_block, _ALIGNED_SCHEMA)
    return aligned.select(inline(transform("words", build_word_struct)))
