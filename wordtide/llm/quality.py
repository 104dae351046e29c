"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wordtide.functions.expressions import let
from wordtide.llm.frames import as_valid_text, with_struct_fields


class Threshold(NamedTuple):
    """The range, ends included, in which a count must lie, or its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# After the rules of Rae et al. (2021), with stop words and capitals as ratios.
THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("word_length", "word_chars", "n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("capitals", "n_capitals", "word_chars", most=0.3),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.03),
    Threshold("repeated_words", "n_repeat_words", "n_words", most=0.5),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for as with was on be by are this from have
    de la le et les des en un une du que qui est pour dans par sur au pas avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine
    el y los del se las por con no una su para es al lo
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 31


def judge_quality(
    docs: DataFrame,
    text_column: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts`, ``failed_rules`` (names, in the table's order) and ``kept``.

    A null text is empty: all its counts are 0, and a ratio to 0 breaks no rule. A value exactly on
    a threshold passes. Rows are judged one by one, with no shuffle.
    Long texts, repeated rows, empty tables and clashing names follow :mod:`wordtide.llm`.
    """

    def verdict(counts: Column) -> Column:
        broken = (
            when(_violates_threshold(rule, counts), rule.name) for rule in thresholds
        )
        failed = array_compact(array(*broken).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(compute_text_counts(as_valid_text(text_column), stop_words), verdict)
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that thresholds can name.

    Words are separated by ASCII white space, and only lines with a word count. ``n_dup_lines`` are
    lines equal to an earlier one. ``n_repeat_words`` are words inside any run of three words that
    occurs twice or more.
    """
    stops = sorted({form for word in stop_words for form in (word, word.capitalize())})

    def counts(text: Column, words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_stop_words": _count_matching(words, lambda word: word.isin(stops)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": regexp_count(text, lit(r"(?md)^[ \t]*+[-*•‣◦][ \t]")),
            "n_ellipsis_lines": _count_matching(lines, _ends_with_ellipsis),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def split(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return let(
            words, lambda words: let(lines, lambda lines: counts(text, words, lines))
        )

    return let(text, split)


def _violates_threshold(rule: Threshold, counts: Column) -> Column:
    value = counts[rule.count]
    if rule.per is not None:
        value = try_divide(value, counts[rule.per])
    return (value < lit(rule.least)) | (value > lit(rule.most))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Sort cheap numbers to find the triples whose hash repeats, then sort only those as text."""
    place_mask = (1 << _POSITION_BITS) - 1

    def triple(place: Column) -> list[Column]:
        return [words[place], words[place + 1], words[place + 2]]

    def hash_and_place(place: Column) -> Column:
        return shiftleft(xxhash64(*triple(place)), _POSITION_BITS).bitwiseOR(place)

    def text_and_place(packed: Column) -> Column:
        place = packed.bitwiseAND(place_mask).cast("int")
        return struct(
            concat_ws(" ", *triple(place)).alias("text"), place.alias("place")
        )

    hashed = transform(sequence(lit(0), size(words) - 3), hash_and_place)
    suspects = _filter_duplicate_keys(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeats = _filter_duplicate_keys(
        transform(suspects, text_and_place), lambda entry: entry["text"]
    )
    covered = transform(repeats["place"], lambda place: sequence(place, place + 2))
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too; sorting must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, place: (key(item) == key(get(ordered, place - 1)))
            | (key(item) == key(get(ordered, place + 1))),
        )

    return let(sort_array(items), with_equal_neighbour)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(
        concat_ws("", regexp_extract_all(text, lit(f"{character_class}+"), 0))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_matching(items: Column, test: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, test))
