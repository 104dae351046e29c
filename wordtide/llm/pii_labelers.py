"""The kinds of personal data: how spans are proposed, and how six weak labelers vote on them.

Patterns are possessive, and those that could restart inside a long run refuse to, so that matching
takes linear time and constant stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    collect_set,
    conv,
    exists,
    forall,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from wordtide.functions.expressions import collection_literal
from wordtide.operators.lookup import fits_broadcast

# Two regex labelers, two gazetteer labelers and two context labelers, in vote array order.
LABELERS = ("shape", "check", "listed", "excluded", "cue", "counter_cue")

# Gazetteers, written as regex alternations.
_MAIL_DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ca|au|br|in|jp|cn|ru"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
_CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|[sr]k[-_]"
_STREETS = "Street|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Way"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|"
    "Elizabeth|Emily|Emma|Fatima|François|Hans|Isabel|Ivan|Jacques|James|Jane|Jean|Jennifer|John|"
    "José|Joseph|Juan|Julia|Jürgen|Klaus|Laura|Linda|Luis|Maria|María|Marie|Mary|Michael|Miguel|"
    "Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|"
    "Thomas|Ursula|Wei|William|Wolfgang"
)
_NON_NAME_WORDS = (
    "The|This|New|United|General|Public|License|Version|University|Company|Inc|Ltd|"
    "Airport|Bay|Bridge|Island|Mountain|Museum|River|Station|Valley"
)
_NAME_CUES = (
    "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora|Dear|Contact|Call|Ask"
)

# Negative context: a number or name that follows one of these words is rarely PII.
_COUNTER_CUES = (
    "version|release|build|section|chapter|isbn|order|invoice|serial|commit|sha|hash"
)


@dataclass(frozen=True)
class Kind:
    """A candidate span pattern for one PII type, with its labeler configuration.

    Attributes:
        name: PII type assigned to matching spans.
        pattern: Regex whose leftmost non-overlapping matches are the candidate spans.
        hint: Cheaper prefilter regex; a text that does not match it cannot match ``pattern``.
        base: Whether a span that passes ``check`` is PII regardless of the votes.
        shape, check: Format regex and digit validator. Each votes positive if the span passes and
            negative otherwise.
        listed, excluded: Gazetteers that vote positive and negative, respectively, on a match.
        cues: Context words that vote positive when they appear just before the span.
        own_words, other_words: Lowercase user-supplied additions to ``listed`` and ``excluded``.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    base: bool = False
    shape: str | None = None
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""
    own_words: frozenset[str] = frozenset()
    other_words: frozenset[str] = frozenset()

    def is_certain(self, span: Column) -> Column:
        return self.check(span) if self.base and self.check else lit(self.base)

    def votes(self, span: Column, left_context: Column) -> Column:
        """The array of the labelers' votes: 1 for personal data, -1 against, 0 for no opinion.

        Lookalikes have the usual form too. So where the digits fail their check, form and gazetteer
        speak for a span only if a cue announces it, as for a mistyped number. A listed word also
        says nothing beside an excluded one, as in the name of a river.
        """

        def binary_vote(condition: Column | None) -> Column:
            return lit(0) if condition is None else when(condition, 1).otherwise(-1)

        def match_flag(
            text: Column, pattern: str | None, words: Collection[str] = ()
        ) -> Column:
            matches = text.rlike(pattern) if pattern else lit(False)
            return (
                matches | _contains_any_word(text, words) if words else matches
            ).cast("int")

        check = binary_vote(self.check(span) if self.check else None)
        cue = match_flag(left_context, _build_cue_pattern(self.cues))
        max_vote = (check + cue >= 0).cast("int") if self.check else lit(1)
        shape = binary_vote(span.rlike(rf"^(?:{self.shape})\z") if self.shape else None)
        excluded = match_flag(span, self.excluded, self.other_words)
        return array(
            least(shape, max_vote),
            check,
            least(
                match_flag(span, self.listed, self.own_words), max_vote, 1 - excluded
            ),
            -excluded,
            cue,
            -match_flag(
                left_context, rf"{_build_cue_pattern(_COUNTER_CUES)}|\p{{L}}\z"
            ),
        )


def extend_gazetteers(gazetteer: DataFrame) -> tuple[Kind, ...]:
    """Extend the built-in gazetteers with a table of ``(kind, word, is_personal)``.

    Each word votes for or against spans of its kind that contain it (case-insensitive). The table
    is sent to every task, so it must be small enough to broadcast.
    """
    entries = gazetteer.select(
        "kind", "is_personal", lower("word").alias("word")
    ).dropna()
    if not fits_broadcast(entries):
        raise ValueError("The gazetteer is too large to be sent to every task")
    rows = entries.groupBy("kind", "is_personal").agg(collect_set("word")).collect()
    word_sets = {
        (kind, is_personal): frozenset(words) for kind, is_personal, words in rows
    }
    if unknown := {kind for kind, _ in word_sets} - {kind.name for kind in KINDS}:
        raise ValueError(
            f"Unknown kinds in the gazetteer: {', '.join(sorted(unknown))}"
        )
    return tuple(
        replace(
            kind,
            own_words=word_sets.get((kind.name, True), frozenset()),
            other_words=word_sets.get((kind.name, False), frozenset()),
        )
        for kind in KINDS
    )


def _contains_any_word(span: Column, words: Collection[str]) -> Column:
    """Check whether the span contains any of ``words``, using a literal hash table (O(1) lookup)."""
    buckets = [[] for _ in words]
    for word in sorted(words):
        buckets[crc32(word.encode()) % len(buckets)].append(word)
    table = collection_literal(buckets, "array<array<string>>")
    return exists(
        split(lower(span), r"[^\p{L}\p{N}]+"),
        lambda word: array_contains(
            table[(F.crc32(word) % len(buckets)).cast("int")], word
        ),
    )


def _build_cue_pattern(cues: str) -> str:
    """Build a regex for a cue at the end of a text, allowing fillers such as "number" and "is"."""
    fillers = "is|at|to|me|on|no|number|address|ist|est|es"
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}{{1,3}}(?:{fillers})){{0,3}}\P{{L}}{{1,5}}\z"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    """Check that the span has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(span)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(span)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_ip_address(span: Column) -> Column:
    in_range = forall(split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)
    return in_range.eqNullSafe(True)


def _is_phone_number(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


def _is_iban(span: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved last, mod 97 is 1."""

    def mod97_step(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(translate(span, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), mod97_step) == 1


_REPEATED_DIGIT_PATTERN = r"^\D*+(\d)(?:\D|\1)*+\z"

_EMAIL = Kind(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint="@",
    base=True,
    shape=r"[A-Za-z0-9].{0,253}\.[A-Za-z]{2,}",
    listed=rf"(?i)\b(?:{_MAIL_DOMAINS})\z",
    excluded=r"(?i)^(?:no-?reply|postmaster|webmaster|user|name)\b",
    cues="e-?mail|mail|mailto|contact|write|reach|courriel|correo",
)
_CARD = Kind(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    base=True,
    shape=r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    check=_is_card_number,
    listed=rf"^(?=.{{13,23}}\z)(?:{_CARD_ISSUERS})",
    excluded=_REPEATED_DIGIT_PATTERN,
    cues="card|visa|mastercard|amex|carte|kreditkarte|tarjeta",
)
_PHONE = Kind(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    base=True,
    shape=r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\) ?|\d{1,5}[ .-]?)\d{2,8}(?:[ .-]\d{2,6}){0,3}",
    check=_is_phone_number,
    listed=rf"^\+(?=.{{9,22}}\z)(?:{_CALLING_CODES})",
    excluded=_REPEATED_DIGIT_PATTERN,
    cues="call|phone|tel|mobile|cell|fax|téléphone|telefon|teléfono",
)

KINDS = (
    _EMAIL,
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        shape=r"(?:(?:[12]\d\d|[1-9]?\d)\b\.?){4}",
        check=_is_ip_address,
        excluded=r"^(?:0|10|127|255|192\.168)\.",
        cues="ip|host|server|client|from",
    ),
    _CARD,
    _PHONE,
    # Cases the four base patterns miss: obfuscated emails, numbers next to other numbers, and IPv6.
    # A labeler abstains on candidates generated by its own pattern.
    replace(
        _EMAIL,
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\[(]at",
        base=False,
        shape=None,
    ),
    replace(
        _CARD, pattern=rf"(?<![\w-])(?:{_CARD.shape})(?!\w)", base=False, shape=None
    ),
    Kind(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        hint=r":\p{XDigit}{0,4}+:",
        shape=r"(?:\w++:){7}\w++|(?:\w++:){2,6}+(?::\w++){1,5}+",
        listed=r"^[23]\p{XDigit}{3}:",
        cues="ip|ipv6|host|server|client",
    ),
    replace(
        _PHONE,
        pattern=r"(?<![\w.-])(?:\+\d{1,3} )?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
        base=False,
    ),
    Kind(
        "ssn",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        shape=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        excluded=_REPEATED_DIGIT_PATTERN,
        cues="ssn|social security",
    ),
    Kind(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_is_iban,
        listed=rf"^(?:{_IBAN_COUNTRIES})",
        cues="iban|account|konto|compte|cuenta",
    ),
    Kind(
        "address",
        r"(?<![\w.-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        listed=rf" \p{{L}}++ (?:{_STREETS})\z",
        cues="lives|living|address|ship|deliver",
    ),
    Kind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_NAME_CUES}) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        hint=r"\p{Lu}\p{Ll}++ \p{Lu}",
        listed=rf"(?:^| )(?:{_GIVEN_NAMES}) ",
        excluded=rf"(?:^| )(?:{_NON_NAME_WORDS}|{_STREETS})(?: |\z)|^(\S+) \1(?: |\z)",
        cues=f"{_NAME_CUES}|name",
    ),
    Kind(
        "credential",
        r"(?<![\w-])[\w-]{16,}+",
        hint=rf"[0-9_-]|{_KEY_PREFIXES}",
        shape=r"(?=.*\d)(?=.*[A-Za-z]).*|[A-Z]{4}(?<=IA).{16}",
        listed=rf"^(?:{_KEY_PREFIXES})",
        excluded=r"(?i)example|changeme|x{6}",
        cues="password|passwd|secret|token|key|bearer|passwort|contraseña",
    ),
)
