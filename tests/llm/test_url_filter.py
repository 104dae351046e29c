"""Tests for URL rules, and for trust propagation against exact solutions. Hosts are fictional."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import get_physical_plan, rows_of
from tests.llm.plain import collect_by_id, read_table_rows
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries, url_filter
from wordtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    infer_links_from_duplicates,
    propagate_trust,
)


def pages(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_df(
        spark, rows_with_ids, "doc_id bigint, url string, html string"
    )


def make_pages_with_links(spark, links):
    rows = [(f"http://{source}/", f'<a href="//{target}">') for source, target in links]
    return pages(spark, rows)


def test_applies_longest_rule_matching_whole_domain_labels(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://a.example.net/EN/": ("a.example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", BLOCK),
        "http://b.example.com/de": ("b.example.com", "/de", None, ALLOW),
        "http://org/fr/?u=http://b.net/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://bare.net?x=/": ("bare.net", "", None, ALLOW),
        "x://É.magnet:80/a\nb#/c": ("É.magnet:80", "/a\nb", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        f"http://a.net/{'x' * 10**6}": ("a.net", f"/{'x' * 10**6}", "net/", BLOCK),
    }
    result_df = filter_urls(
        pages(spark, [(url, None) for url in cases]), queries.URL_RULES
    )
    assert collect_by_id(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
    assert "Python" not in get_physical_plan(result_df)


def test_trust_propagates_forward_and_distrust_backward(spark):
    html_by_host = {
        "good.test": '<a class="x" HREF="https://Friend.test/a">',
        "friend.test": "<a href='//bad.test'> <a href=/local>",
        "farm.test": '<a href="http://bad.test/">',
        "feeder.test": '<a href="http://farm.test/"> <a href="http://feeder.test/">',
        "listed.test": '<a href="http://victim.test/">',
        "victim.test": '<img src="http://bad.test/x.png">',
    }
    pages_df = pages(
        spark, [(f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    rules = [Rule(ALLOW, "good.test"), Rule(ALLOW, "bad.test"), Rule(BLOCK, "bad.test")]
    seed_rows = [("Listed.test", BLOCK), (None, BLOCK)]
    seeds_df = create_local_df(spark, seed_rows, "host string, verdict string")
    verdicts = collect_by_id(filter_urls(pages_df, rules, seeds=seeds_df), "verdict")
    assert verdicts == [ALLOW, ALLOW, BLOCK, BLOCK, BLOCK, ALLOW]


def test_seed_weight_is_fraction_of_host_pages_blocked_by_rules(spark):
    paths = {"half.test": ["x", "a"], "quarter.test": ["x", "a", "b", "c"]}
    pages_df = pages(
        spark, [(f"http://{host}/{path}", "") for host in paths for path in paths[host]]
    )
    result_df = filter_urls(pages_df, [Rule(BLOCK, "test", "/x")]).where("path = '/a'")
    assert collect_by_id(result_df, "distrust", "verdict") == [
        (0.075, BLOCK),
        (0.0375, ALLOW),
    ]


def test_scores_match_exact_pagerank_solution(spark, either_join, monkeypatch):
    monkeypatch.setattr(url_filter, "_LINKS_PER_SALT", 3)
    rng = random.Random(0)
    num_hosts = 30
    damping = 0.3
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    }
    links_df = create_local_df(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seed_rows = [("1", ALLOW, 1.0), ("2", ALLOW, 1.0), ("0", BLOCK, 1.0)]
    seeds_df = create_local_df(
        spark, seed_rows, "host string, verdict string, mass double"
    )
    scores = np.zeros((num_hosts, 2))
    for host, *host_scores in propagate_trust(
        links_df, seeds_df, damping, tolerance=1e-3
    ).collect():
        scores[int(host)] = host_scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for actual, matrix, seed_hosts in zip(
        scores.T, (adjacency, adjacency.T), ([1, 2], [0])
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        restart = (1 - damping) * np.isin(np.arange(num_hosts), seed_hosts)
        expected = np.linalg.solve(np.eye(num_hosts) - damping * transition.T, restart)
        assert actual == pytest.approx(expected, abs=1e-3)


def test_distrust_is_not_diluted_by_unrelated_seeds(spark, either_join):
    chain = [("feeder.test", "farm.test"), ("farm.test", "blocked.net")]
    self_links = [(f"lone{i}.net",) * 2 for i in range(1000)]
    result_df = filter_urls(
        make_pages_with_links(spark, chain + self_links), queries.URL_RULES
    )
    assert collect_by_id(result_df, "distrust", "verdict")[:2] == [
        (0.108375, BLOCK),
        (0.1275, BLOCK),
    ]


def test_distrust_propagates_through_wide_fan_out_and_fan_in(spark):
    chain = [(f"hop{i + 1}", f"hop{i}") for i in range(4)]
    fan_out_df = spark.range(10_000).selectExpr("concat('fan', id) AS host")
    links_df = create_local_df(spark, chain, "source string, target string")
    links_df = links_df.union(fan_out_df.selectExpr("host", "'hop4'")).union(
        fan_out_df.selectExpr("'hub'", "host")
    )
    hosts_df = spark.range(1000).selectExpr(
        "if(id = 0, 'hop0', concat('lone', id)) AS host"
    )
    seeds_df = hosts_df.selectExpr("host", f"'{BLOCK}' AS verdict", "1D AS mass")
    hub_rows = propagate_trust(links_df, seeds_df).where("host = 'hub'").collect()
    assert [row.distrust for row in hub_rows] == pytest.approx([0.15 * 0.85**6])


def test_verdicts_do_not_depend_on_tolerance(spark):
    pages_df = make_pages_with_links(
        spark, [("twin.test", "bad.net"), ("bad.net", "twin.test")]
    )
    # The distrust of twin.test converges to 1/3, but is only 0.328 after five iterations.
    result_df = filter_urls(
        pages_df, queries.URL_RULES, min_distrust=0.333, damping=0.5, tolerance=0.1
    )
    assert collect_by_id(result_df, "verdict") == [BLOCK, BLOCK]


def test_duplicate_pages_link_to_first_host_with_same_title(spark, either_join):
    long_html = f"{'<p>filler' * 100_000}<title>{'t' * 100_000}"
    rows = [
        *[(5, "http://late/", "<title>A</title>")] * 2,
        (None, "http://anonymous/", "<title>A"),
        (2, "http://Tied.b/", "<title>A</title><title>B"),
        (2, "http://tied.a/", "<title>A"),
        (1, None, "<title>A"),
        (7, "http://long.copy/", long_html),
        (6, "http://long/", long_html),
        *(
            (8, f"http://untitled{n}/", html)
            for n, html in enumerate([None, "", "<title><"] * 2)
        ),
    ]
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS title", "2 AS source")
    assert rows_of(infer_links_from_duplicates(pages_df)) == [
        ("anonymous", "tied.a"),
        ("late", "tied.a"),
        ("long.copy", "long"),
        ("tied.b", "tied.a"),
    ]
    assert infer_links_from_duplicates(pages_df.limit(0)).isEmpty()


def test_url_verdicts_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    first_host_by_title = {}
    links = set()
    host_verdicts = defaultdict(list)
    rule_results = []
    for page in read_table_rows(data_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host = host.lower()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, rule_name, verdict = max(matching_rules, default=[None] * 3)
        host_verdicts[host].append(verdict)
        rule_results.append((page["page_id"], host, path, rule_name, verdict))
        if title := re.search("<title>([^<]+)", page["html"]):
            links.add((host, first_host_by_title.setdefault(title[1], host)))

    hosts = sorted(host_verdicts)
    adjacency = np.array(
        [[a != b and (a, b) in links for b in hosts] for a in hosts], float
    )
    scores = []
    for matrix, verdict in ((adjacency, ALLOW), (adjacency.T, BLOCK)):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        restart = [
            0.15 * host_verdicts[host].count(verdict) / len(host_verdicts[host])
            for host in hosts
        ]
        scores.append(
            dict(
                zip(
                    hosts,
                    np.linalg.solve(np.eye(len(hosts)) - 0.85 * transition.T, restart),
                )
            )
        )
    rows = rows_of(queries.url_verdicts(spark, data_dir))
    for row, (*page, verdict) in zip(rows, rule_results, strict=True):
        trust, distrust = (
            round(score_by_host[page[1]], 12) for score_by_host in scores
        )
        link_verdict = BLOCK if distrust >= 0.05 and distrust > trust else ALLOW
        assert row[:5] == (*page, verdict or link_verdict)
        assert row[5:] == pytest.approx((trust, distrust), abs=1e-4)
    assert {row[4] for row in rows if row[3] is None} == {ALLOW, BLOCK}
