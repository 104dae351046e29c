"""A prefix trie over conversation turns, used to measure the savings from prefix sharing.

Texts are scanned once and each prefix is hashed to a 128-bit signature. Conversations are then
partitioned by subtree. Each task builds a z-fast trie and expands its compressed edges.

A skewed prefix with too many conversations for one task, such as the root or a common system
prompt, is *shared*: its conversations are partitioned by the next turn instead. Each task emits
partial aggregates for a shared node, which are then summed. Values that must be counted only once
are counted by the task that holds the node's minimum ``conv_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import blake2b
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    floor,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.functions.expressions import total
from wordtide.llm import arrays
from wordtide.llm.frames import stored
from wordtide.llm.zfast_trie import TrieEntry, ZFastTrie
from wordtide.runtime import shuffle_partitions

MAX_TURNS_PER_TRIE = 400_000
MAX_SHARED_NODES = 250_000

_SIGNATURE_BYTES = 16
_ROOT_SIGNATURE = bytes(_SIGNATURE_BYTES)
_SAMPLES_PER_TRIE = 128
_BATCH_ROWS = 4096
_NULL_ID_RANK = math.inf
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_PARTIAL_NODE_SCHEMA = (
    "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint, shared boolean"
)

# Maps each shared node's signature to (rank of its minimum conv_id, whether it has children).
_SharedNodes = Mapping[bytes, tuple[float, bool]]


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns; the empty prefix is the root.

    Attributes:
        nodes: One row per node, with the ``node`` and ``parent`` signatures; ``conv_id``, the
            minimum id among conversations with this prefix; ``depth``; ``parent_conv_id``;
            ``n_convs``, the number of conversations with this prefix; ``n_children``; ``n_leaves``,
            the number of leaves in the subtree, including the node itself; and ``saved_chars``, the
            code points saved by storing each turn in the subtree once, not once per conversation.
        ends: Each ``conv_id`` with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    conversations: DataFrame, turns_per_trie: int = MAX_TURNS_PER_TRIE
) -> PrefixTrie:
    """Build the prefix trie from rows with a unique integer ``conv_id`` and a ``turns`` array.

    :func:`wordtide.llm.conversations.collect_turns` produces this input and handles nulls, ties and
    duplicate rows. Turns are equal if their roles and full texts match. A conversation with no
    turns ends at the root, and a null id sorts last. Other columns are ignored. Empty input yields
    no nodes, not even a root.

    Args:
        turns_per_trie: Approximate maximum number of turns in one task's trie. The result depends
            neither on this value nor on which prefixes are shared (at most ``MAX_SHARED_NODES``).
    """
    spark = conversations.sparkSession
    paths = stored(_build_prefix_paths(conversations))
    [(n_turns,)] = paths.agg(total(size("path"))).collect()
    n_partitions = max(shuffle_partitions(spark), math.ceil(n_turns / turns_per_trie))
    shared = spark.sparkContext.broadcast(
        _find_shared_nodes(paths, n_turns / n_partitions)
    )

    subtree = arrays.apply_in_chunks(
        partial(_find_subtree_roots, shared), "binary", col("path")
    )
    fallback_key = col("conv_id").cast("string").cast("binary")
    partitioned = paths.withColumn(
        "subtree", coalesce(subtree, fallback_key)
    ).repartition(n_partitions, "subtree")
    schema = StructType.fromDDL(_PARTIAL_NODE_SCHEMA)
    build_partition = partial(_build_and_expand, shared, to_arrow_schema(schema))
    partial_nodes = stored(
        partitioned.drop("subtree").mapInArrow(build_partition, schema)
    )

    unshared = partial_nodes.where(~col("shared")).drop("shared")
    grouped = partial_nodes.where("shared").groupBy(
        *unshared.drop(*_SUM_COLUMNS).columns
    )
    nodes = unshared.unionByName(
        grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return PrefixTrie(
        nodes, paths.select("conv_id", element_at("path", -1).alias("node"))
    )


def _build_prefix_paths(conversations: DataFrame) -> DataFrame:
    """Compute the signature and last-turn text length of every prefix of each conversation."""
    turns = coalesce("turns", array())
    serialized = transform(
        turns, lambda t: concat_ws(":", length(t.role), t.role, t.text)
    )
    digests = transform(serialized, lambda content: unhex(sha2(content, 256)))
    sizes = array_prepend(transform(turns, lambda t: zeroifnull(length(t.text))), 0)
    path = arrays.apply_in_chunks(
        _compute_prefix_signatures, "array<binary>", digests, size=1 << 16
    )
    return conversations.select(
        col("conv_id").cast("long"), path.alias("path"), sizes.alias("sizes")
    )


def _compute_prefix_signatures(digests: pa.Array) -> pa.Array:
    def chain_hash(prefix: bytes, digest: bytes) -> bytes:
        return blake2b(prefix + digest, digest_size=_SIGNATURE_BYTES).digest()

    paths = [
        list(accumulate(turns, chain_hash, initial=_ROOT_SIGNATURE))
        for turns in digests.to_pylist()
    ]
    return pa.array(paths, pa.list_(pa.binary()))


def _find_shared_nodes(paths: DataFrame, turns_per_trie: float) -> _SharedNodes:
    """Sample to find prefixes that would fill over a quarter of a trie, then compute exact stats.

    A prefix is sampled at least as often as its extensions, so a shared node's parent is shared too.
    """
    stride = max(1, int(turns_per_trie / _SAMPLES_PER_TRIE))
    draws = floor((size("path") + pmod(xxhash64("conv_id"), lit(stride))) / stride)
    prefixes = posexplode("path").alias("depth", "node")
    sample = (
        paths.where(draws > 0)
        .select(draws.alias("draws"), prefixes)
        .groupBy("depth", "node")
    )
    counts = sample.agg(F.sum("draws").alias("draws"), count("*").alias("members"))
    skewed = counts.where(
        (col("draws") * stride > turns_per_trie / 4) & (col("members") > 1)
    )
    skewed = (
        skewed.orderBy(desc("draws"), "depth").limit(MAX_SHARED_NODES).select("node")
    )
    skewed = skewed.union(paths.sparkSession.range(1).select(lit(_ROOT_SIGNATURE)))

    exploded = paths.select("conv_id", size("path").alias("size"), prefixes)
    grouped = exploded.join(broadcast(skewed), "node", "left_semi").groupBy("node")
    stats = grouped.agg(F.min("conv_id"), bool_or(col("size") > col("depth") + 1))
    return {
        bytes(node): (_id_to_rank(min_id), has_children)
        for node, min_id, has_children in stats.collect()
    }


def _find_subtree_roots(shared: Broadcast[_SharedNodes], paths: pa.Array) -> pa.Array:
    """Return the first unshared node on each path, or null if all its nodes are shared."""
    shared_nodes = shared.value
    roots = [
        next((node for node in path if node not in shared_nodes), None)
        for path in paths.to_pylist()
    ]
    return pa.array(roots, pa.binary())


def _build_and_expand(
    shared: Broadcast[_SharedNodes],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie(_ROOT_SIGNATURE)
    for batch in batches:
        ids, paths, sizes = (column.to_pylist() for column in batch.columns)
        trie.insert(map(TrieEntry, map(_id_to_rank, ids), paths, sizes))
    if trie.root.ends or trie.root.children:
        rows = _expand_trie(trie, shared.value)
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _expand_trie(trie: ZFastTrie, shared: _SharedNodes) -> Iterator[tuple]:
    """Expand each compressed edge bottom-up into one ``_PARTIAL_NODE_SCHEMA`` row per depth."""
    nodes = trie.bottom_up()
    min_ranks = {}
    subtree_totals = {}
    for node in nodes:
        min_ranks[node] = min(
            [*node.ends, *(min_ranks[child] for child in node.children.values())]
        )
    for node in nodes:
        subtotals = [
            (len(node.ends), 0, 0, 0),
            *map(subtree_totals.pop, node.children.values()),
        ]
        n_convs, n_children, n_leaves, saved_chars = map(sum, zip(*subtotals))
        _, path, sizes = node.witness
        for depth in range(node.depth, node.top, -1):
            local_stats = min_ranks[node], depth < node.depth or bool(node.children)
            global_min_rank, has_children = shared.get(path[depth], local_stats)
            is_owner = int(global_min_rank == min_ranks[node])
            n_leaves += is_owner and not has_children
            saved_chars += (n_convs - is_owner) * sizes[depth]

            parent = path[depth - 1] if depth else None
            parent_rank = min_ranks.get(
                node if depth > node.top + 1 else node.parent, _NULL_ID_RANK
            )
            parent_rank = shared[parent][0] if parent in shared else parent_rank
            key = (
                path[depth],
                parent,
                _rank_to_id(global_min_rank),
                depth,
                _rank_to_id(parent_rank),
            )
            yield *key, n_convs, n_children, n_leaves, saved_chars, path[
                depth
            ] in shared
            n_children = is_owner
        subtree_totals[node] = n_convs, n_children, n_leaves, saved_chars


def _id_to_rank(conv_id: int | None) -> float:
    return _NULL_ID_RANK if conv_id is None else conv_id


def _rank_to_id(rank: float) -> int | None:
    return None if rank == _NULL_ID_RANK else rank
