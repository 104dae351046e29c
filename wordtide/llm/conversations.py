"""Aggregate a DataFrame with one row per turn into one row per conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, transform

from wordtide.fields import named
from wordtide.llm.frames import as_valid_text


def collect_turns(
    df: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Group rows by conversation into ``conv_id`` and an ordered ``(role, text)`` array, ``turns``.

    Null turn numbers sort first, and ties are broken by role and then text. A null role or text
    becomes an empty string, duplicate rows are kept, and rows with a null id form one conversation.
    Other columns are dropped. Each conversation must fit in a single task's memory.
    """
    role = as_valid_text(role_column).alias("role")
    text = as_valid_text(text_column).alias("text")
    turn_struct = struct(named(turn_column).alias("number"), role, text)
    turns = transform(
        sort_array(collect_list(turn_struct)), lambda t: turn(t.role, t.text)
    )
    return df.groupBy(named(id_column).alias("conv_id")).agg(turns.alias("turns"))


def turn(role: Column, text: Column) -> Column:
    """Build a ``(role, text)`` struct, the element type of ``turns``."""
    return struct(role.alias("role"), text.alias("text"))
