"""Segmentation of paired word and phonetic transcripts at word boundaries found in both.

Some letters almost always map to one phone, such as ``m`` to ``M``. Reducing both transcripts of a
recording to those letters gives two nearly identical sequences, called *skeletons*. A boundary is
an *anchor* if its surrounding skeleton context occurs at exactly one candidate boundary in each
transcript, so anchors can be found with a group-by.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lead,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wordtide.functions.expressions import let, collection_literal, total
from wordtide.operators.blocks import choose_partition_count
from wordtide.studies.speech import is_sound

# Approximate upper limit on a segment's word count times its token count.
MAX_SEGMENT_CELLS = 1_000_000

# Skeleton letters on each side of a boundary. The short context tolerates irregular spellings, and
# the long one disambiguates repetitive speech.
_CONTEXT_SIZES = (4, 12)
_NEIGHBOURS = 8
_MIN_RELIABLE_SHARE = 0.8
_MAX_RELIABLE = 64
_WORDS_PER_TASK = 100_000


def find_reliable_letters(pairing_counts: DataFrame) -> dict[str, str]:
    """Map phones to the letters they almost always pair with, given ``(letter, sound, count)``."""
    pairs = pairing_counts.groupBy("letter", "sound").agg(F.sum("count").alias("uses"))
    totals = (
        F.sum("uses").over(Window.partitionBy(key)) for key in ("letter", "sound")
    )
    shares = pairs.withColumn("share", col("uses") / greatest(*totals))
    reliable_pairs = shares.where(
        (col("share") >= _MIN_RELIABLE_SHARE) & (col("uses") > 1)
    )
    top_pairs = reliable_pairs.orderBy(desc("uses"), "sound").limit(_MAX_RELIABLE)
    return dict(top_pairs.select("sound", "letter").collect())


def find_anchors(recordings: DataFrame, letters: Mapping[str, str]) -> DataFrame:
    """Return ``(filename, word, token)``: each anchor's offsets into ``words`` and ``tokens``.

    Both offsets increase monotonically within a recording. A spurious match is out of order with
    its neighbours, and all matches in such a conflict are dropped, since losing an anchor only
    makes a segment longer. Only whole recordings are shuffled, into enough partitions for each
    task to group its boundaries in memory.
    """
    skeletons = [("word", _spelled(letters)), ("token", _build_phone_skeleton(letters))]
    [(total_words,)] = recordings.agg(total(array_size("words"))).collect()
    partitioned = recordings.repartition(
        choose_partition_count(recordings, total_words, _WORDS_PER_TASK), "filename"
    )
    matches = (
        _find_unambiguous_boundaries(partitioned, dict(skeletons))
        .groupBy("filename", "context")
        .agg(
            *(when(count(side) == 1, F.max(side)).alias(side) for side, _ in skeletons)
        )
        .dropna()
        .drop("context")
        .distinct()
    )
    token = col("token")
    window = Window.partitionBy("filename").orderBy("word", desc("token"))

    def is_after_previous(frame_start: int) -> Column:
        return token > coalesce(
            F.max(token).over(window.rowsBetween(frame_start, -1)), lit(0)
        )

    is_before_next = token < coalesce(
        F.min(token).over(window.rowsBetween(1, _NEIGHBOURS)), token + 1
    )
    for in_order in (
        is_after_previous(-_NEIGHBOURS) & is_before_next,
        is_after_previous(Window.unboundedPreceding),
    ):
        matches = (
            matches.withColumn("in_order", in_order).where("in_order").drop("in_order")
        )
    return matches


def cut_into_pieces(
    recordings: DataFrame, anchors: DataFrame, max_cells: int = MAX_SEGMENT_CELLS
) -> DataFrame:
    """Split recordings at anchors into ``(filename, word, token, words, tokens, anchored)`` rows.

    Every word and token belongs to exactly one segment. ``word`` and ``token`` are its start
    offsets, and ``anchored`` is true if it ends at an anchor. Spans of hundreds of words without an
    anchor are split into equal parts of about ``max_cells``, so the cost always stays linear.
    """
    starts = anchors.union(recordings.select("filename", lit(0), lit(0)))
    window = Window.partitionBy("filename").orderBy("word")
    next_anchor = lead(struct("word", "token")).over(window)
    spans = starts.withColumn("next", next_anchor).join(recordings, "filename")
    sizes = {
        side: (coalesce(col("next")[side], size(f"{side}s")) - col(side)).cast("long")
        for side in ("word", "token")
    }
    num_parts = greatest(ceil(sqrt(sizes["word"] * sizes["token"] / max_cells)), lit(1))
    part = col("part")

    def slice_part(side: str) -> tuple[Column, Column]:
        start, end = (
            (col(side) + floor(sizes[side] * split_index / num_parts)).cast("int")
            for split_index in (part - 1, part)
        )
        return start.alias(side), F.slice(f"{side}s", start + 1, end - start).alias(
            f"{side}s"
        )

    (word_offset, words), (token_offset, tokens) = slice_part("word"), slice_part(
        "token"
    )
    anchored = (col("next").isNotNull() & (part == num_parts)).alias("anchored")
    exploded = spans.withColumn("part", explode(sequence(lit(1), num_parts)))
    return exploded.select(
        "filename", word_offset, token_offset, words, tokens, anchored
    )


def _spelled(letters: Mapping[str, str]) -> Column:
    """Build the skeleton of ``words``, collapsing consecutive repeats of a letter within a word."""
    pattern = lit(f"({'|'.join(letters.values()) or '(?!)'})\\1*+")

    def extract_entries(word: Column, place: Column) -> Column:
        return transform(
            regexp_extract_all(word, pattern, 1),
            lambda letter: _skeleton_entry(letter, place),
        )

    return flatten(transform("words", extract_entries))


def _build_phone_skeleton(letters: Mapping[str, str]) -> Column:
    """Build the skeleton of ``tokens``, with a null letter for each pause or noise."""
    letter_by_phone = collection_literal(letters, "map<string,string>")
    entries = transform(
        "tokens", lambda token, place: _skeleton_entry(letter_by_phone[token], place)
    )
    return F.filter(
        entries, lambda e: e.letter.isNotNull() | ~is_sound(get("tokens", e.place))
    )


def _skeleton_entry(letter: Column, place: Column) -> Column:
    return struct(letter.alias("letter"), place.alias("place"))


def _find_unambiguous_boundaries(
    recordings: DataFrame, skeletons: Mapping[str, Column]
) -> DataFrame:
    """Return ``(filename, context, *sides)`` for skeleton gaps with exactly one possible boundary.

    Each row has the boundary offset in the column for its own side, and null in the other.
    """

    def with_boundaries(entries: Column) -> Column:
        def mark_boundary(entry: Column, index: Column) -> Column:
            prev = get(entries, index - 1)
            before_prev = get(entries, index - 2)
            is_single_pause = before_prev.letter.isNotNull()
            is_adjacent = entry.place == prev.place + 1
            is_unambiguous = when(prev.letter.isNull(), is_single_pause).otherwise(
                is_adjacent
            )
            return _skeleton_entry(entry.letter, when(is_unambiguous, prev.place + 1))

        return F.filter(
            transform(entries, mark_boundary), lambda entry: entry.letter.isNotNull()
        )

    position = col("at")
    context_size = col("reach")
    context_hash = xxhash64(
        F.slice("letters", position - context_size + 1, 2 * context_size)
    ).alias("context")
    skeleton_array = array(
        *(let(skeleton, with_boundaries) for skeleton in skeletons.values())
    )
    offset_cols = (
        when(col("side") == side_index, col("boundary")).alias(side)
        for side_index, side in enumerate(skeletons)
    )
    # Use an outer explode so that Spark does not infer a filter that recomputes each skeleton.
    return (
        recordings.select(
            "filename", posexplode_outer(skeleton_array).alias("side", "skeleton")
        )
        .select(
            "filename",
            "side",
            col("skeleton.letter").alias("letters"),
            "skeleton.place",
        )
        .select(
            "filename",
            "side",
            "letters",
            posexplode_outer("place").alias("at", "boundary"),
        )
        .dropna(subset="boundary")
        .withColumn("reach", explode(lit(list(_CONTEXT_SIZES))))
        .where(position.between(context_size, size("letters") - context_size))
        .select("filename", context_hash, *offset_cols)
    )
