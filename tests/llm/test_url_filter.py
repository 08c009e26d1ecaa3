"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    build_host_graph,
    propagate_trust,
)
from tests.comparison import assert_same_rows, disable_broadcast_joins, collect_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents, make_dataframe

LINK_SCHEMA = "source string, target string"


def make_pages(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return documents(spark, rows_with_ids).withColumnsRenamed(
        {"text": "url", "lang": "html"}
    )


def solve_trust_scores(
    adjacency: np.ndarray, seeds: np.ndarray, damping: float = 0.85
) -> np.ndarray:
    """Compute exact trust and distrust scores by solving their linear systems."""
    scores = []
    for matrix, restart in zip((adjacency, adjacency.T), (1 - damping) * seeds):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores.append(
            np.linalg.solve(
                np.eye(len(matrix)) - damping * transition_matrix.T, restart
            )
        )
    return np.array(scores)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("x://net/", "net", "/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://internet/", "internet", "/", None),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/"),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None),
        ("http://É.org/fr/\n/a://b", "É.org", "/fr/\n/a://b", "org/fr/"),
        ("file:///fr/" + "x" * 100_000, "", "/fr/" + "x" * 100_000, None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = make_pages(spark, [case[:1] for case in cases])
    verdicts_df = filter_urls(
        pages, queries.URL_RULES, build_host_graph(pages), tolerance=1
    )
    actual = collect_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"))
    assert_same_rows([row[:4] for row in actual], cases)
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(verdict == verdict_by_rule[rule] for *_, rule, verdict in actual if rule)
    assert {verdict for _, host, *_, verdict in actual if not host} == {ALLOW}
    assert_extra_columns_preserved(verdicts_df)


def test_host_graph_is_built_from_anchors_and_parent_domains(spark):
    html = """<A class=x HREF = 'HTTP://B.test/x'><a href=//c#top><a href="/own">
        <a href="http://www.a.test"><img src="http://image.test/">
        <a data-href="http://data.test/"><a href="mailto:x@mail.test">"""
    pages = make_pages(
        spark, [("http://www.a.test/", html), (None, html), ("http://lone/", None)]
    )
    outgoing_links = [("www.a.test", target) for target in ("b.test", "c", "a.test")]
    assert_same_rows(
        collect_rows(build_host_graph(pages)),
        [*outgoing_links, ("a.test", "www.a.test")],
    )


def test_trust_scores_match_exact_solution(spark):
    rng = random.Random(0)
    edges = {
        (rng.randrange(40), rng.choice([0, rng.randrange(50)])) for _ in range(150)
    }
    adjacency = np.zeros((50, 50))
    adjacency[tuple(zip(*edges))] = 1
    seeds = np.zeros((2, 50))
    seeds[0, [1, 2]], seeds[1, [0, 45]] = (1, 0.5), (1, 0.25)
    expected = solve_trust_scores(adjacency, seeds, damping=0.5)

    links = make_dataframe(spark, [(str(a), str(b)) for a, b in edges] * 2, LINK_SCHEMA)
    seeds = zip(map(str, range(50)), *seeds)
    seeds = make_dataframe(spark, seeds, "host string, trust double, distrust double")
    actual = np.zeros((2, 50))
    with disable_broadcast_joins(spark):
        for host, *scores in collect_rows(propagate_trust(links, seeds, damping=0.5)):
            actual[:, int(host)] = scores
    assert actual == pytest.approx(expected, abs=1e-6)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {"good": ["news"], "news": ["spam"], "spam": ["victim"]}
    links |= {"feeder": ["farm"], "farm": ["spam"]}
    hosts = [*links, "victim", "lone"]
    anchors = {
        host: "".join(f'<a href="//{target}/">' for target in links.get(host, ()))
        for host in hosts
    }
    pages = make_pages(
        spark, [(f"http://{host}/", html) for host, html in anchors.items()]
    )
    rules = [Rule(ALLOW, "good", "/"), Rule(BLOCK, "spam", "/")]
    verdicts_df = filter_urls(pages, rules, build_host_graph(pages))
    blocked = collect_rows(
        verdicts_df.filter(verdicts_df.verdict == BLOCK).select("host")
    )
    assert sorted(blocked) == [("farm",), ("feeder",), ("spam",)]


def test_distrust_propagates_across_thirty_hops(spark):
    padding = "<p>" + "x " * 1_000_000
    rows = [
        (f"http://h{i}/", padding * (i == 7) + f"<a href=//h{i + 1}>")
        for i in range(31)
    ]
    pages = make_pages(spark, rows)
    rules = [Rule(BLOCK, "h30", "/"), Rule(ALLOW, "h30", "/")]
    verdicts_df = filter_urls(
        pages, rules, build_host_graph(pages), min_distrust=0.001
    ).orderBy("doc_id")
    expected = [
        (BLOCK, pytest.approx(0.15 * 0.85 ** (30 - i), abs=1e-6)) for i in range(31)
    ]
    assert collect_rows(verdicts_df.select("verdict", "distrust")) == expected


def test_query_verdicts_match_exact_solution(spark, medium_data):
    scored_pages = queries.url_verdicts(spark, medium_data).collect()
    links = collect_rows(
        build_host_graph(queries.read_table(spark, medium_data, "pages"))
    )
    page_counts = Counter(page.host for page in scored_pages)
    host_index = {
        host: i
        for i, host in enumerate({*page_counts, *(h for link in links for h in link)})
    }
    adjacency = np.zeros((len(host_index), len(host_index)))
    seeds = np.zeros((2, len(host_index)))
    for source, target in links:
        adjacency[host_index[source], host_index[target]] = 1
    for page in filter(lambda page: page.rule, scored_pages):
        seeds[int(page.verdict == BLOCK), host_index[page.host]] += (
            1 / page_counts[page.host]
        )
    scores = solve_trust_scores(adjacency, seeds)
    for page in scored_pages:
        trust, distrust = scores[:, host_index[page.host]]
        assert (page.trust, page.distrust) == pytest.approx((trust, distrust), abs=1e-6)
        assert page.rule or (page.verdict == BLOCK) == (
            distrust >= 0.05 and distrust > trust
        )


def test_empty_tables_and_rules_are_accepted(spark):
    pages = make_pages(spark, [])
    assert collect_rows(filter_urls(pages, [], build_host_graph(pages))) == []
