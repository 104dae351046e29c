"""Text cleaning and tokenization into words or phonemes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    get,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Placeholder that replaces the entire text when it is not valid UTF-8.
INVALID_TEXT_MARKER = "BADDATA"

# Abbreviations that keep their trailing period.
ABBREVIATIONS = "mr|ms|mrs|dr|prof|rev|rep|sen|st|sr|jr|ft|gen|adm|lt|col|etc"

# Case-insensitive word token patterns, in priority order: the first match at each position is used.
WORD_RULES = {
    "number or price": r"\$?\p{Nd}+(?:\.\p{Nd}+)?",
    "abbreviation": rf"(?:{ABBREVIATIONS})\.",
    "note or language with a sharp": r"[a-gjx]#",
    "word, possessive included": r"\p{L}+(?:'s)?",
    "any other mark": r"[^\p{L}\p{Z}\r\n]",
}

# Fast path: most text is spaces and plain words. Handling those before the full rules produces the
# same tokens at well over twice the speed.
_PLAIN_WORD = r"\p{L}++(?![.#'])"

TOKEN_PATTERNS = {
    "words": rf"(?=[^ ])(?:{_PLAIN_WORD}|(?iu:{'|'.join(WORD_RULES.values())}))",
    "phonemes": r"(?U)\w++\S?",
}
CUSTOM_PATTERN_PREFIX = "pattern:"


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and each line feed with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def clean_text(raw: Column) -> Column:
    """Decode bytes or a string to one line of text, or to ``BADDATA`` if it is not UTF-8."""
    text = raw.cast("string")
    return when(~is_valid_utf8(text), INVALID_TEXT_MARKER).otherwise(
        replace_line_breaks(text)
    )


def tokenize(text: Column | str, mode: str = "words") -> Column:
    """Split text into an array of tokens, preserving case. Tokens never contain spaces.

    ``words`` returns words, numbers and single punctuation marks. ``phonemes`` returns phonemes
    with their stress digit and at most one trailing mark, so the pause ``{SP}`` becomes ``SP}``.
    ``pattern:<regex>`` returns the matches of a custom Java regex, split on spaces.
    """
    if mode.startswith(CUSTOM_PATTERN_PREFIX):
        matches = regexp_extract_all(
            text, lit(mode.removeprefix(CUSTOM_PATTERN_PREFIX)), 0
        )
        return regexp_extract_all(array_join(matches, " "), lit("[^ ]+"), 0)
    if mode not in TOKEN_PATTERNS:
        raise ValueError(
            f"Unknown token mode {mode!r}; choose from {', '.join(TOKEN_PATTERNS)}"
        )
    return regexp_extract_all(text, lit(TOKEN_PATTERNS[mode]), 0)


def starts_with_letter(token: Column) -> Column:
    """Check whether a token starts with a letter, which excludes numbers and punctuation."""
    return token.rlike(r"\A\p{L}")


def count_phrase(tokens: Column, spellings: Sequence[Collection[str]]) -> Column:
    """Count the occurrences of a phrase, given the accepted spellings of each of its words."""

    def matches_at(token: Column, index: Column) -> Column:
        ngram = [token] + [
            get(tokens, index + offset) for offset in range(1, len(spellings))
        ]
        return reduce(
            and_, (word.isin(*accepted) for word, accepted in zip(ngram, spellings))
        )

    return array_size(F.filter(tokens, matches_at)).cast("long")
