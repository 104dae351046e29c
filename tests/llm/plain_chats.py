"""Python reference implementations for conversations, prefixes and hashes, with synthetic turns."""

from collections import defaultdict
from hashlib import sha256

from tests.helpers import in_order
from tests.llm.plain import EDGE_CASE_TEXTS, random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

EDGE_CASE_TURNS = [
    *((1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2, 5, "user", "twice")] * 2,
    (2, None, "system", "unnumbered"),
    (2, 5, "assistant", "tied"),
    (2, -1, None, None),
    (3, 0, "user", random_text(0, 200_000)),
    (3, 1, "assistant", "﻿marked 😀"),
    (4, 0, "user", random_text(0, 200_000) + "."),
    (5, 0, "a", "b:c"),
    (6, 0, "a:b", "c"),
    (7, 0, "", ""),
    (-8, 0, None, None),
    (None, 0, "", None),
    (None, 1, "user", "no id"),
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def group_conversations(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def expected_prefix_rows(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    rows = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_rows = ids_by_prefix[prefix], [
            rows[child] for child in children[prefix]
        ]
        n_leaves = sum(row[5] for row in child_rows) or 1
        saved_chars = sum(row[6] for row in child_rows) + (len(conv_ids) - 1) * len(
            prefix[-1][1] if prefix else ""
        )
        terminal_ids = [
            str(c)
            for c in conv_ids
            if c is not None and len(conversations[c]) == len(prefix)
        ]
        node = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        rows[prefix] = (
            *node,
            len(conv_ids),
            len(child_rows),
            n_leaves,
            saved_chars,
            digest(",".join(terminal_ids)),
        )
        children[prefix[:-1]].append(prefix)
    return in_order(rows.values())


def expected_chat_rows(conversations):
    rows = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        rows.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    return in_order(rows)
