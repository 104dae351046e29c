"""Classify URLs by rule, falling back to trust and distrust propagated over the host link graph.

Trust is personalised PageRank from trusted hosts along links (Gyöngyi et al., 2004). Distrust
propagates from blocked hosts along reversed links (Krishnan and Raj, 2006), since a host controls its
outbound links but not its inbound ones. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    md5,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from wordtide.fields import named
from wordtide.functions.expressions import total
from wordtide.llm.frames import (
    unused_column_name,
    stored,
    as_valid_text,
    with_struct_fields,
)
from wordtide.operators.lookup import fits_broadcast, lookup

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.05
TOLERANCE = 1e-4

_STATE_KEYS = ["verdict", "host"]
_STEPS_PER_CONVERGENCE_CHECK = 5
# High-degree hosts are salted into buckets of about this many links to limit join skew.
_LINKS_PER_SALT = 10_000
_SCORE_DECIMALS = 12
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    html_column: str = "html",
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its host's distrust is at least ``min_distrust`` and exceeds its trust. A URL that is null or
    lacks ``://`` gets an empty host and path and is allowed. Null HTML contributes no links.
    See :mod:`wordtide.llm` for handling of long texts, duplicate rows, empty tables and name collisions.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow and
    block. A host that appears only as a link target is evaluated on its root path. An isolated seed
    of weight 1 scores ``1 - damping``.

    Args:
        links: ``(source, target)`` host pairs, added to the hyperlinks extracted from the pages.
        seeds: Any number of ``(host, verdict)`` rows, added to the seeds derived from the rules.
        tolerance: The maximum amount by which a score may be underestimated. Does not affect verdicts.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    url = as_valid_text(url_column)
    host = extract_host(url).alias("host")
    path = regexp_extract(url, _URL_PATTERN, 2).alias("path")
    links = stored(
        _build_host_graph(
            pages.select(host, as_valid_text(html_column).alias("html")), links
        )
    )
    all_seeds = _build_seeds_from_rules(pages.select(host, path), links, rules)
    if seeds is not None:
        explicit_seeds = seeds.select("verdict", _ascii_lower(col("host")), lit(1.0))
        all_seeds = (
            all_seeds.union(explicit_seeds)
            .groupBy(*_STATE_KEYS)
            .agg(F.max("mass").alias("mass"))
        )
    all_seeds = all_seeds.where(col("host") != "")
    scores = stored(propagate_trust(links, all_seeds, damping, tolerance, min_distrust))

    temp_column = unused_column_name(pages)
    scores = scores.select("host", struct("trust", "distrust").alias(temp_column))
    scored_pages = lookup(
        with_struct_fields(pages, struct(host, path)), scores, "host", "left"
    )
    trust, distrust = (
        coalesce(col(temp_column)[name], lit(0.0)) for name in ("trust", "distrust")
    )
    link_verdict = when(_is_distrusted(trust, distrust, min_distrust), BLOCK).otherwise(
        ALLOW
    )
    rule = _match_longest_rule(rules)
    verdict = coalesce(rule["verdict"], link_verdict)
    output_columns = {
        "rule": rule["name"],
        "trust": trust,
        "distrust": distrust,
        "verdict": verdict,
    }
    return scored_pages.withColumns(output_columns).drop(temp_column)


def infer_links_from_duplicates(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Link each host with a duplicate page title to the host that published the title first.

    Republishing a page is treated as an endorsement, like a hyperlink, because many crawls have few
    cross-host hyperlinks. Returns distinct ``(source, target)`` rows. The first publisher is chosen
    by ascending page id (nulls last), then by host. Pages without a title or a host are ignored.
    """
    title = regexp_extract(as_valid_text(html_column), "<title>([^<]*)", 1)
    source = extract_host(as_valid_text(url_column))
    page_id = named(id_column)
    valid_pages = pages.where((title != "") & (source != ""))
    grouped = valid_pages.groupBy(md5(title).alias("title"), source.alias("source"))
    title_hosts = stored(grouped.agg(F.min(page_id).alias("page")))
    first_host = min_by("source", struct(isnull("page"), "page", "source")).alias(
        "target"
    )
    links = lookup(
        title_hosts, stored(title_hosts.groupBy("title").agg(first_host)), "title"
    )
    return (
        links.where(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Return ``(host, trust, distrust)`` from distinct links and ``(verdict, host, mass)`` seeds.

    Masses are not normalised, so scores are comparable across graph sizes. In each iteration a host
    retains ``1 - damping`` of its incoming mass and splits the rest evenly among its links. Trust and
    distrust propagate in a single join. Iteration stops once no score can grow by more than
    ``tolerance`` and no verdict under ``min_distrust`` can change, even if all residual mass were to
    reach one host.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    residual = col("moving")
    accumulated = col("arrived")
    seeds = stored(
        seeds.select(*_STATE_KEYS, "mass", "mass").toDF(
            *_STATE_KEYS, "moving", "arrived"
        )
    )
    edges = stored(_build_transitions(links, seeds, damping))
    # The state has at most one row per zero-weight self-loop, so these bound its size.
    self_loops = edges.where(col("share") == 0)
    can_broadcast = fits_broadcast(self_loops)
    state = seeds.join(self_loops.select(*_STATE_KEYS, "salts"), _STATE_KEYS)
    contribution = residual * col("share")
    previous_total = when(col("share") == 0, accumulated)
    while not _has_converged(state, damping, tolerance, min_distrust):
        for step in range(1, _STEPS_PER_CONVERGENCE_CHECK + 1):
            salted = state.withColumn(
                "salt", explode(sequence(lit(0), col("salts") - 1))
            )
            salted = salted.drop("salts")
            joined = edges.join(
                broadcast(salted) if can_broadcast else salted, [*_STATE_KEYS, "salt"]
            )
            sums = joined.groupBy("verdict", "next")
            sums = sums.agg(
                total(contribution),
                total(contribution) + total(previous_total),
                F.max("salts"),
            )
            state = sums.toDF(*state.columns)
            if not can_broadcast or step == _STEPS_PER_CONVERGENCE_CHECK:
                state = stored(state)
    return _aggregate_scores(state, damping)


def _has_converged(
    state: DataFrame, damping: float, tolerance: float, min_distrust: float
) -> bool:
    """Return whether propagation can stop. On a tie it continues to ``_SCORE_DECIMALS`` precision."""
    # Upper bound on what all remaining iterations can add to the sum of all scores.
    [(error_bound,)] = state.agg(damping * total("moving")).collect()
    if error_bound < 0.5 * 10**-_SCORE_DECIMALS:
        return True
    if error_bound > tolerance or error_bound >= min_distrust:
        return False
    trust = col("trust")
    distrust = col("distrust")
    worst_case = _is_distrusted(trust, distrust + error_bound, min_distrust)
    best_case = _is_distrusted(trust + error_bound, distrust, min_distrust)
    return _aggregate_scores(state, damping).where(worst_case != best_case).isEmpty()


def _aggregate_scores(state: DataFrame, damping: float) -> DataFrame:
    def score(verdict: str) -> Column:
        accumulated = total(when(col("verdict") == verdict, col("arrived")))
        return F.round((1 - damping) * accumulated, _SCORE_DECIMALS)

    return state.groupBy("host").agg(
        score(ALLOW).alias("trust"), score(BLOCK).alias("distrust")
    )


def _is_distrusted(trust: Column, distrust: Column, min_distrust: float) -> Column:
    return (distrust >= min_distrust) & (distrust > trust)


def _build_transitions(links: DataFrame, seeds: DataFrame, damping: float) -> DataFrame:
    """Return weighted transition edges as ``(verdict, host, next, share, salt, salts)``.

    ``share`` is the fraction of the host's mass sent to ``next``. Every host also has a zero-weight
    self-loop that carries its running total. A host's edges are salted according to its degree, and
    ``salts`` is the number of salt buckets for ``next``.
    """
    forward = (lit(ALLOW), "source", "target")
    backward = (lit(BLOCK), "target", "source")
    edges = (
        links.select(*forward).union(links.select(*backward)).toDF(*_STATE_KEYS, "next")
    )
    receiving_hosts = seeds.select(*_STATE_KEYS).union(edges.select("verdict", "next"))
    hosts = edges.unionByName(receiving_hosts, allowMissingColumns=True).groupBy(
        *_STATE_KEYS
    )
    degree = count("next")
    num_salts = floor(degree / _LINKS_PER_SALT) + 1
    hosts = stored(hosts.agg(degree.alias("degree"), num_salts.alias("salts")))

    weight = damping / col("degree")
    salt = pmod(xxhash64("next"), "salts")
    transitions = lookup(edges, hosts, _STATE_KEYS).select(*edges.columns, weight, salt)
    targets = hosts.select("verdict", col("host").alias("next"), "salts")
    transitions = lookup(
        transitions.toDF(*edges.columns, "share", "salt"), targets, ["verdict", "next"]
    )
    self_loops = hosts.select(*_STATE_KEYS, "host", lit(0.0), lit(0), "salts")
    return transitions.union(self_loops)


def _build_host_graph(pages: DataFrame, extra_links: DataFrame | None) -> DataFrame:
    """Return distinct ``(source, target)`` host links from ``(host, html)`` pages and ``extra_links``."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1))
    links = pages.select("host", explode_outer(targets)).toDF("source", "target")
    if extra_links is not None:
        links = links.union(extra_links.select("source", "target"))
    links = links.select(
        *(_ascii_lower(col(name)).alias(name) for name in links.columns)
    )
    return links.where("source != '' AND target != '' AND source != target").distinct()


def _build_seeds_from_rules(
    urls: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``(verdict, host, mass)`` seeds. Hosts with no pages fall back to their root path."""
    root_urls = links.select("target", lit("/"), lit(False))
    all_urls = urls.withColumn("is_page", lit(True)).union(root_urls)
    all_urls = all_urls.select(
        "host", "is_page", _match_longest_rule(rules)["verdict"].alias("ruling")
    )

    def verdict_fraction(verdict: str) -> Column:
        is_match = col("ruling").eqNullSafe(verdict).cast("double")
        return coalesce(avg(when(col("is_page"), is_match)), avg(is_match)).alias(
            verdict
        )

    fractions = all_urls.groupBy("host").agg(
        verdict_fraction(ALLOW), verdict_fraction(BLOCK)
    )
    masses = fractions.unpivot("host", [ALLOW, BLOCK], "verdict", "mass")
    return masses.where(col("mass") > 0).select(*_STATE_KEYS, "mass")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``(name, verdict)`` struct of the longest rule matching ``host`` and ``path``, or null."""
    host = concat(lit("."), col("host"))
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    matches = [
        when(
            host.endswith(_ascii_lower(lit(f".{rule.host}")))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
