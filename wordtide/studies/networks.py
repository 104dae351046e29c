"""Word adjacency graph analyses: PageRank centrality and collocation clusters."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from wordtide.functions.expressions import total
from wordtide.operators.components import connected_components
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import fits_broadcast, lookup
from wordtide.runtime import materialize, scratch_table
from wordtide.studies.phrases import count_word_pairs

# PageRank iterations between convergence checks, and the maximum number of checks.
_ITERATIONS_PER_CHECK = 5
_MAX_CONVERGENCE_CHECKS = 200

# Each task emits one partial sum per destination word, so fewer, larger tasks shuffle less data.
_EDGES_PER_TASK = 10_000_000


def word_network_rank(
    corpus: Corpus, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``(word, followers, centrality)`` from PageRank over count-weighted bigram edges.

    Converges when no centrality has a relative change above ``tolerance`` over five iterations.
    """
    nodes, links = _build_word_graph(corpus)
    [(num_edges,)] = nodes.agg(total("followers")).collect()
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism, num_edges // _EDGES_PER_TASK
    )
    # Partition the edges by source node and cache them, so only the ranks are shuffled on each
    # iteration. Skew is bounded because a word's out-degree cannot exceed the vocabulary size.
    out_weights = nodes.select("node", "out_uses").hint("shuffle_hash")
    transition_prob = zeroifnull(col("uses") / col("out_uses")).alias("chance")
    links = links.join(out_weights, "node").select("node", "follower", transition_prob)
    nodes = nodes.drop("out_uses")
    links = links.repartition(num_partitions, "node").persist()
    try:
        links.count()
        centralities = _run_pagerank(nodes, links, num_partitions, damping, tolerance)
        return nodes.join(centralities.hint("shuffle_hash"), "node").drop("node")
    finally:
        links.unpersist()


def _build_word_graph(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return nodes ``(node, word, followers, out_uses)`` and edges ``(node, follower, uses)``.

    Every node also gets a zero-weight self-loop, so it appears in each iteration's aggregation.
    """
    words = corpus.word_uses().select(
        "word", monotonically_increasing_id().alias("node")
    )
    words = materialize(words)
    links = corpus.totals(2)
    can_broadcast = fits_broadcast(words)
    for word_col, node_col in (("w1", "node"), ("w2", "follower")):
        links = lookup(
            links, words.toDF(word_col, node_col), word_col, small=can_broadcast
        ).drop(word_col)
    links = materialize(links)
    out_edge_aggs = count("*").alias("followers"), F.sum("uses").alias("out_uses")
    nodes = materialize(
        words.join(links.groupBy("node").agg(*out_edge_aggs), "node", "left")
    )
    links = links.select("node", "follower", "uses").union(
        nodes.select("node", "node", lit(0))
    )
    return nodes.fillna({"followers": 0}), links


def _run_pagerank(
    nodes: DataFrame,
    links: DataFrame,
    num_partitions: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    rank, prev_rank = col("rank"), col("earlier")
    state = nodes.drop("word").withColumns({"rank": lit(1.0), "earlier": lit(None)})
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        [(num_nodes, total_mass, dangling_mass, relative_change)] = state.agg(
            count("*"),
            F.sum(rank),
            total(when(col("followers") == 0, rank)),
            F.max(rank / prev_rank) / F.min(rank / prev_rank) - 1,
        ).collect()
        if num_nodes == 0 or (
            relative_change is not None and relative_change <= tolerance
        ):
            return state.select("node", (rank / lit(total_mass)).alias("centrality"))

        # Rescale ranks so the teleport term is 1 per node and every iteration has the same plan.
        teleport_mass = (
            (1 - damping) * total_mass + damping * dangling_mass
        ) / num_nodes
        state = state.withColumn("rank", rank / teleport_mass)
        ranks = state.select("node", rank)
        for _ in range(_ITERATIONS_PER_CHECK):
            partitioned_ranks = ranks.repartition(num_partitions, "node").hint(
                "shuffle_hash"
            )
            contributions = links.join(partitioned_ranks, "node").groupBy("follower")
            ranks = contributions.agg(1 + damping * F.sum(col("chance") * rank)).toDF(
                "node", "rank"
            )
        state = state.select("node", "followers", rank.alias("earlier"))
        state = scratch_table(ranks.join(state.hint("shuffle_hash"), "node"))
    raise RuntimeError(f"The walk did not settle to within {tolerance}")


def collocation_families(
    corpus: Corpus, min_dice: Fraction = Fraction(1, 5), min_uses: int = 5
) -> DataFrame:
    """Group words into connected components of collocations with a Dice score >= ``min_dice``.

    Each component is labelled with its lexicographically smallest word.
    """
    marginal_sum = col("first_uses") + col("second_uses")
    meets_min_dice = (
        2 * col("uses") * min_dice.denominator >= marginal_sum * min_dice.numerator
    )
    links = (
        count_word_pairs(corpus, min_uses)
        .where(meets_min_dice)
        .select("word1", "word2")
    )
    components = connected_components(links).toDF("word", "family")
    component_sizes = components.groupBy("family").agg(count("*").alias("family_size"))
    return lookup(components, component_sizes, "family")
