"""Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980), without later changes.

During stemming, a ``y`` that acts as a consonant is encoded as ``Y``. This makes vowels a simple
character class, so each of the paper's conditions can be written as a regular expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    when,
)

from wordtide.functions.expressions import let, collection_literal

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"

# Suffixes and their replacements, in the order given in the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"


def stem(word: Column) -> Column:
    """Return a word's lowercase stem, ignoring ``'s``; null unless the rest is ASCII letters."""

    def stem_ascii_word(stripped: Column) -> Column:
        lowered = lower(stripped)
        stemmed = when(length(stripped) <= 2, lowered).otherwise(
            _strip_suffixes(lowered)
        )
        return when(stripped.rlike(r"\A[A-Za-z]+\z"), stemmed)

    return let(replace(word, lit("'s"), lit("")), stem_ascii_word)


def _strip_suffixes(word: Column) -> Column:
    steps = (
        partial(_replace_suffix, replacements=PLURAL_SUFFIXES, least_measure=0),
        _strip_verb_ending,
        lambda word: regexp_replace(word, f"^({_CONSONANT}*{_VOWEL}.*)[yY]$", "$1i"),
        partial(_replace_suffix, replacements=DOUBLE_SUFFIXES, least_measure=1),
        partial(_replace_suffix, replacements=DERIVATIONAL_SUFFIXES, least_measure=1),
        _strip_final_suffix,
        _strip_final_e,
        _undouble_final_l,
    )
    word = regexp_replace(word, f"(^|{_VOWEL})y", "$1Y")
    for step in steps:
        word = let(word, step)
    return replace(word, lit("Y"), lit("y"))


def _measure(word: Column) -> Column:
    """Return Porter's measure *m*, the number of vowel-consonant sequences."""
    return regexp_count(word, lit(_VOWEL + _CONSONANT))


def _is_short(word: Column) -> Column:
    return (_measure(word) == 1) & word.rlike(f"{_CONSONANT}{_VOWEL}[^aeiouywxY]$")


def _drop_last_letter(word: Column) -> Column:
    return left(word, length(word) - 1)


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], least_measure: int
) -> Column:
    """Replace a suffix if the remaining stem has a measure of at least ``least_measure``.

    Only the longest matching suffix is tried, since it is the leftmost regex match.
    """

    def apply_replacement(base: Column) -> Column:
        suffix = substr(word, length(base) + 1)
        ending = try_element_at(
            collection_literal(replacements, "map<string,string>"), suffix
        )
        return coalesce(
            when(_measure(base) >= least_measure, concat(base, ending)), word
        )

    return let(
        regexp_replace(word, f"(?:{'|'.join(replacements)})$", ""), apply_replacement
    )


def _strip_verb_ending(word: Column) -> Column:
    base = regexp_replace(word, "(?:eed|ed|ing)$", "")
    return (
        when(word.endswith("eed") & (_measure(base) > 0), _drop_last_letter(word))
        .when(word.endswith("eed") | (base == word) | ~base.rlike(_VOWEL), word)
        .when(base.rlike(r"([^aeiouylsz])\1$|yY$"), _drop_last_letter(base))
        .when(base.rlike("(?:at|bl|iz)$") | _is_short(base), concat(base, lit("e")))
        .otherwise(base)
    )


def _strip_final_suffix(word: Column) -> Column:
    base = regexp_replace(word, f"(?:{FINAL_SUFFIXES})$", "")
    return when(_measure(base) > 1, base).otherwise(word)


def _strip_final_e(word: Column) -> Column:
    base = regexp_replace(word, "e$", "")
    return when((_measure(base) > 0) & ~_is_short(base), base).otherwise(word)


def _undouble_final_l(word: Column) -> Column:
    should_undouble = word.endswith("ll") & (_measure(word) > 1)
    return when(should_undouble, _drop_last_letter(word)).otherwise(word)
