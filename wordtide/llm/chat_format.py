"""Format conversations as training text with a loss mask, using only native Spark expressions.

The format is lossless: :meth:`ChatTemplate.parse` recovers every turn, even one that contains the
template's own markers. Message text therefore cannot inject a turn from another role.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from wordtide.functions.expressions import let, prefix_sums
from wordtide.llm.conversations import turn
from wordtide.llm.frames import unused_column_name

_ESCAPE = "\\"


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation's turns.

    Text is escaped by inserting a backslash after the first character of every control string and
    after every backslash. For this to be safe, each control string must have at least two
    characters, contain no backslash, and not be a prefix of another. Its first character must not
    appear at a later position in any control string.

    Attributes:
        begin: The prefix of every conversation.
        markers: The opening and closing markers for each known role.
        other_role: The markers for any other role: before its name, after it, and after its message.
        joiner: The separator between turns that are merged into one message.
        trained_roles: The roles whose text is included in the loss mask.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    joiner: str = "[MORE]"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls
        first_chars = {_ESCAPE, *(control[:1] for control in controls)}
        for control in controls:
            if (
                len(control) < 2
                or control[0] == _ESCAPE
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"The control string {control!r} cannot be escaped safely"
                )
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(
                    f"The control string {control!r} begins or repeats another"
                )

    def escape(self, text: Column) -> Column:
        """Escape the control strings and backslashes in a text."""
        patterns = (
            f"{re.escape(ctrl[0])}(?={re.escape(ctrl[1:])})" for ctrl in self._controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        prefix, suffix, _ = map(lit, self.other_role)
        cases = (
            when(role == name, marker) for name, (marker, _) in self.markers.items()
        )
        return coalesce(*cases, concat(prefix, self.escape(role), suffix))

    def closing(self, role: Column) -> Column:
        cases = (
            when(role == name, marker) for name, (_, marker) in self.markers.items()
        )
        return coalesce(*cases, lit(self.other_role[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into its ``(role, text)`` turns."""
        body = substr(formatted, lit(len(self.begin) + 1))
        messages = array_remove(split(body, _alternation_pattern(self._closings)), "")
        return flatten(transform(messages, lambda message: self._turns_of(message)))

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""

        # The decoder drops a leading byte order mark, so each slice starts one character early.
        def extract_span(data: Column, span: Column) -> Column:
            padded = substring(
                data, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
            )
            return self.unescape(substr(decode(padded, "UTF-32"), lit(2)))

        # UTF-32 is fixed-width, so slicing a span does not need to scan from the start of the text.
        utf32 = encode(formatted, "UTF-32")
        return let(
            utf32,
            lambda buf: transform(loss_spans, lambda span: extract_span(buf, span)),
        )

    @property
    def _closings(self) -> list[str]:
        return sorted(
            {self.other_role[2], *(closing for _, closing in self.markers.values())}
        )

    @property
    def _controls(self) -> list[str]:
        openings = (opening for opening, _ in self.markers.values())
        return [
            self.begin,
            self.joiner,
            *self.other_role[:2],
            *openings,
            *self._closings,
        ]

    def _turns_of(self, message: Column) -> Column:
        prefix, suffix, _ = self.other_role
        openings = {name: opening for name, (opening, _) in self.markers.items()}
        cases = (
            when(message.startswith(opening), name)
            for name, opening in openings.items()
        )
        custom_role = substr(substring_index(message, suffix, 1), lit(len(prefix) + 1))
        content = split(message, _alternation_pattern([suffix, *openings.values()]), 2)[
            1
        ]
        texts = split(content, re.escape(self.joiner))
        return let(
            coalesce(*cases, self.unescape(custom_role)),
            lambda role: transform(texts, lambda text: turn(role, self.unescape(text))),
        )


def format_chats(
    conversations: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Add the ``formatted`` text and ``loss_spans`` columns to each conversation.

    Consecutive turns with the same role are merged into one message. Spans are ``(start, end)``
    code point offsets, end exclusive. They cover each text of a trained role, excluding control
    strings.

    ``conversations`` must have a ``turns`` column as produced by
    :func:`wordtide.llm.conversations.collect_turns`, which handles nulls, ties and duplicate rows.
    An empty text is kept as a turn with an empty span, and a conversation with no turns yields only
    the ``begin`` string. See :mod:`wordtide.llm` for how long texts, empty DataFrames and column
    name collisions are handled.
    """
    template = template or ChatTemplate()

    def add_markers(message: Column) -> Column:
        return struct(
            template.opening(message.role).alias("opening"),
            transform(message.texts, lambda text: template.escape(text)).alias("texts"),
            template.closing(message.role).alias("closing"),
            message.role.isin(*template.trained_roles).alias("trained"),
        )

    def render(message: Column) -> Column:
        content = array_join(message.texts, template.joiner)
        return concat(message.opening, content, message.closing)

    tmp_col = unused_column_name(conversations)
    df = conversations.withColumn(
        tmp_col, transform(merge_turns(col("turns")), add_markers)
    )
    formatted = concat(lit(template.begin), array_join(transform(tmp_col, render), ""))
    result_cols = {
        "formatted": formatted,
        "loss_spans": _loss_spans(col(tmp_col), template),
    }
    return df.withColumns(result_cols).drop(tmp_col)


def merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` messages."""

    def build_messages(all_turns: Column) -> Column:
        def get_run_start(current: Column, index: Column) -> Column:
            return when(~current.role.eqNullSafe(get(all_turns, index - 1).role), index)

        def merge_run(start: Column, end: Column) -> Column:
            run = F.slice(
                all_turns, start + 1, coalesce(end, F.size(all_turns)) - start
            )
            return struct(
                all_turns[start].role.alias("role"), run["text"].alias("texts")
            )

        return let(
            array_compact(transform(all_turns, get_run_start)),
            lambda starts: transform(
                starts, lambda pos, i: merge_run(pos, get(starts, i + 1))
            ),
        )

    return let(turns, build_messages)


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from the prefix sums of the text and control string lengths."""

    def measure_message(message: Column) -> Column:
        def measure_text(text: Column, index: Column) -> Column:
            is_last = index == F.size(message.texts) - 1
            return struct(
                when(index == 0, length(message.opening)).otherwise(0).alias("before"),
                length(text).alias("own"),
                when(is_last, length(message.closing))
                .otherwise(joiner_length)
                .alias("after"),
                message.trained.alias("trained"),
            )

        return transform(message.texts, measure_text)

    def build_span(size: Column, offset: Column) -> Column:
        end = len(template.begin) + offset - size.after
        return when(
            size.trained, struct((end - size.own).alias("start"), end.alias("end"))
        )

    def build_spans(sizes: Column) -> Column:
        offsets = prefix_sums(
            transform(sizes, lambda size: size.before + size.own + size.after)
        )
        return array_compact(zip_with(sizes, offsets, build_span))

    joiner_length = len(template.joiner)
    return let(flatten(transform(messages, measure_message)), build_spans)


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
