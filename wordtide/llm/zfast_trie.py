"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010), built by each task over its conversations.

A sequence is represented by its *path*: the signatures of its prefixes, starting with the empty one.
Each node represents one edge of the compacted trie and is keyed by its *handle*: the prefix at the
depth along that edge that is divisible by the highest power of two. A binary search that probes
these depths finds where a path exits the trie in a logarithmic number of lookups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple


class TrieEntry(NamedTuple):
    """A sequence's id, its path, and the size of the last element of each prefix."""

    id: Any
    path: Sequence[bytes]
    sizes: Sequence[int]


class Node:
    """A trie edge covering the prefixes of the entry ``witness`` with lengths in ``(top, depth]``."""

    __slots__ = ("children", "depth", "ends", "parent", "top", "witness")

    def __init__(self, witness: TrieEntry, depth: int) -> None:
        self.witness = witness
        self.top = -1
        self.depth = depth
        self.parent: Node | None = None
        self.children: dict[bytes, Node] = {}
        self.ends: list[Any] = []

    def agreement(self, path: Sequence[bytes]) -> int:
        """Return the greatest depth at which ``path`` matches this edge, assuming it reaches the edge."""
        depths = range(self.top + 1, min(self.depth + 1, len(path)))
        node_path = self.witness.path
        return self.top + bisect_left(
            depths, True, key=lambda depth: node_path[depth] != path[depth]
        )


def two_fattest(low: int, high: int) -> int:
    """Return the 2-fattest number in ``(low, high]``: the one with the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """A compacted trie whose nodes are looked up by handle instead of by traversal from the root."""

    def __init__(self, empty_prefix: bytes) -> None:
        self.root = Node(TrieEntry(None, [empty_prefix], [0]), 0)
        self._by_handle: dict[bytes, Node] = {}

    def bottom_up(self) -> list[Node]:
        """Return all nodes, with children ordered before their parents."""
        return [
            *sorted(self._by_handle.values(), key=lambda node: -node.depth),
            self.root,
        ]

    def exit_of(self, path: Sequence[bytes]) -> tuple[Node, int]:
        """Return the exit node and depth of a path's longest prefix match, using fat binary search."""
        node, high = self.root, len(path) - 1
        while node.depth < high:
            probe_depth = two_fattest(node.depth, high)
            if match := self._by_handle.get(path[probe_depth]):
                node = match
            else:
                high = probe_depth - 1
        if node.depth + 1 < len(path):
            node = node.children.get(path[node.depth + 1], node)
        return node, node.agreement(path)

    def insert(self, batch: Iterable[TrieEntry]) -> None:
        """Find the exit point of every entry in the current trie, then insert the entries together.

        If several entries need the same new branch, one creates it and the rest are retried in the
        next round. Sorting by last signature gives a pseudo-random order, so few rounds are needed.
        """
        pending = sorted(batch, key=lambda entry: entry.path[-1])
        while pending:
            entries_by_exit = defaultdict(list)
            for entry in pending:
                entries_by_exit[self.exit_of(entry.path)].append(entry)
            pending = []
            for node, depth in sorted(
                entries_by_exit, key=lambda exit_point: exit_point[1]
            ):
                branch_node = node if depth == node.depth else self._split(node, depth)
                for entry in entries_by_exit[node, depth]:
                    if len(entry.path) == depth + 1:
                        branch_node.ends.append(entry.id)
                    elif entry.path[depth + 1] in branch_node.children:
                        pending.append(entry)
                    else:
                        self._hang(
                            Node(entry, len(entry.path) - 1), branch_node
                        ).ends.append(entry.id)

    def _split(self, child: Node, depth: int) -> Node:
        del self._by_handle[_get_handle(child)]
        new_parent = self._hang(Node(child.witness, depth), child.parent)
        self._hang(child, new_parent)
        return new_parent

    def _hang(self, node: Node, parent: Node) -> Node:
        node.parent, node.top = parent, parent.depth
        parent.children[node.witness.path[node.top + 1]] = self._by_handle[
            _get_handle(node)
        ] = node
        return node


def _get_handle(node: Node) -> bytes:
    return node.witness.path[two_fattest(node.top, node.depth)]
