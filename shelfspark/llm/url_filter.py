"""URL filtering with allow and block rules, propagated to other hosts through the link graph.

Trust propagates forward from allowed hosts, since good sites rarely link to bad ones. Distrust
propagates backward from blocked hosts, since linking to a bad site is suspicious. Both use
personalized PageRank (Gyöngyi et al., 2004; Krishnan and Raj, 2006) with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import sum_or_zero
from shelfspark.llm.columns import join_lookup, let, null_to_empty
from shelfspark.operators.joins import join_dimension, prepare_repeated_join, stack
from shelfspark.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute or scheme-relative anchor href. Other links stay on their host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
_STEPS_PER_CHECKPOINT = 5
_NODES_PER_TASK = 100_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no host.
    """
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no host part."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def build_host_graph(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Build the host graph as distinct (``source``, ``target``) edges.

    Each page adds edges from its host to the hosts of its anchors. A host and its parent domain,
    excluding the top-level domain, are also linked in both directions, since the parts of a site
    share its reputation. Pages with a null or hostless URL add no edges.
    """
    linked_hosts = F.array_distinct(
        F.regexp_extract_all(null_to_empty(html_column), F.lit(_LINKED_HOST_PATTERN), 1)
    )
    anchors = pages.select(
        url_host(url_column).alias("source"), linked_hosts.alias("linked")
    )
    anchors = anchors.select("source", F.explode_outer("linked").alias("target"))
    anchors = anchors.withColumn("target", _ascii_lower(F.col("target"))).distinct()

    def build_edge(source: Column, target: Column) -> Column:
        return F.struct(source.alias("source"), target.alias("target"))

    def build_domain_edges(domains: Column) -> Column:
        parent_edges = F.transform(
            domains, lambda domain, i: build_edge(domain, F.get(domains, i + 1))
        )
        return F.concat(
            parent_edges,
            F.transform(parent_edges, lambda e: build_edge(e["target"], e["source"])),
        )

    hierarchy = F.filter(
        _host_and_parent_domains(F.col("source")), lambda domain: domain.contains(".")
    )
    links = F.array_append(
        let(hierarchy, build_domain_edges), build_edge(F.col("source"), F.col("target"))
    )
    edges = anchors.select(F.inline(links))
    return edges.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from the seeds.

    ``seeds`` has the same columns and gives each host's restart mass. A host distributes a
    ``damping`` fraction of its trust evenly over its outgoing links, and of its distrust over its
    incoming links. Mass is not normalized to 1, so scores are comparable across graph sizes.

    Iteration stops when the residual mass, which bounds every score's error, is below
    ``tolerance``. Convergence is guaranteed because each step propagates at most ``damping`` times
    the mass of the previous one.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    forward_edge = F.struct(
        _node_key("source", True).alias("node"), _node_key("target", True).alias("to")
    )
    reverse_edge = F.struct(
        _node_key("target", False).alias("node"), _node_key("source", False).alias("to")
    )
    links, link_count = materialize_counted(
        links.select("source", "target").dropna().distinct()
    )
    edges = links.select(F.inline(F.array(forward_edge, reverse_edge)))
    edge_weights = edges.groupBy("node").agg((damping / F.count("*")).alias("share"))
    edges = join_dimension(
        edges, edge_weights, "node", spread_by="to", at_most=2 * link_count
    )
    edges = materialize(edges, columnar=True)

    seeds, seed_count = materialize_counted(seeds, columnar=True)
    restarts = stack(
        seeds.select(
            _node_key("host", True).alias("node"), F.col("trust").alias("mass")
        ),
        seeds.select(
            _node_key("host", False).alias("node"), F.col("distrust").alias("mass")
        ),
    )
    restarts = restarts.filter(F.col("mass") > 0).withColumn(
        "mass", F.col("mass") * (1 - damping)
    )
    max_nodes = 2 * (link_count + seed_count)
    join_edges = prepare_repeated_join(
        edges, "node", restarts, max_nodes, spread_by="to"
    )
    ranks, metrics = materialize_with_metrics(restarts, mass=sum_or_zero("mass"))
    residual = metrics["mass"] * damping / (1 - damping)
    decay = damping**_STEPS_PER_CHECKPOINT
    while residual > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranked_edges = join_edges(ranks)
            contributions = ranked_edges.select(
                "to", F.col("mass") * F.col("share")
            ).toDF("node", "mass")
            ranks = (
                stack(restarts, contributions)
                .groupBy("node")
                .agg(F.sum("mass").alias("mass"))
            )
            ranks = ranks.coalesce(max_nodes // _NODES_PER_TASK + 1)
        prev_metrics, (ranks, metrics) = metrics, materialize_with_metrics(
            ranks, mass=sum_or_zero("mass")
        )
        residual = decay * min(
            residual, (metrics["mass"] - prev_metrics["mass"]) / (1 - decay)
        )

    linked_hosts = links.select(F.explode(F.array("source", "target")).alias("host"))
    hosts = stack(linked_hosts, seeds.select("host")).distinct()
    nodes = hosts.withColumn("forwards", F.explode(F.lit([True, False])))
    ranked = nodes.withColumn("node", _node_key("host", F.col("forwards"))).join(
        ranks, "node"
    )
    return ranked.groupBy("host").agg(
        F.sum(F.when(F.col("forwards"), F.col("mass")).otherwise(0)).alias("trust"),
        F.sum(F.when(~F.col("forwards"), F.col("mass")).otherwise(0)).alias("distrust"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    links: DataFrame,
    *,
    url_column: str = "url",
    damping: float = 0.85,
    tolerance: float = 1e-6,
    min_distrust: float = 0.05,
    distrust_ratio: float = 1.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    Each host is seeded with the fractions of its pages that rules allow and block. A URL with no
    matching rule is blocked if its host's distrust is at least ``min_distrust`` and exceeds
    ``distrust_ratio`` times its trust. A large rule set can be a DataFrame with ``Rule``'s columns.

    A null or hostless URL has an empty host and path, and is allowed. Duplicate pages are all
    counted and get the same verdict. Empty input produces empty output, and other columns are
    preserved.
    """
    if not isinstance(rules, DataFrame):
        rules = _build_rule_table(pages, rules)
    host = url_host(url_column)
    path = url_path(url_column)
    urls = materialize(
        pages.select(host.alias("host"), path.alias("path")), columnar=True
    )
    rules_by_host, matched_host_count = _rules_by_host(urls, rules)

    with_rules = join_dimension(
        urls, rules_by_host, "host", spread_by="path", at_most=matched_host_count
    )
    with_rules = with_rules.withColumn(
        "verdict", _first_matching_rule(F.col("rules"), F.col("path"))["verdict"]
    )
    seeds = with_rules.groupBy("host").agg(
        (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
        (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias("distrust"),
    )
    hosts = propagate_trust(links, seeds, damping, tolerance).join(
        rules_by_host, "host", "left"
    )
    hosts, host_count = materialize_counted(hosts.withColumnRenamed("host", "key"))

    def build_output_columns(match: Column) -> dict[str, Column]:
        rule = _first_matching_rule(match["rules"], path)
        # Round so that ties don't depend on floating-point summation order.
        trust = F.round(F.coalesce(match["trust"], F.lit(0.0)), 9)
        distrust = F.round(F.coalesce(match["distrust"], F.lit(0.0)), 9)
        is_distrusted = (distrust >= min_distrust) & (distrust > distrust_ratio * trust)
        return {
            "host": host,
            "path": path,
            "rule": rule["name"],
            "verdict": F.coalesce(
                rule["verdict"], F.when(is_distrusted, BLOCK).otherwise(ALLOW)
            ),
            "trust": trust,
            "distrust": distrust,
        }

    return join_lookup(
        pages,
        host,
        hosts,
        build_output_columns,
        at_most=host_count,
        spread_by=url_column,
    )


def _build_rule_table(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return pages.sparkSession.range(1, numPartitions=1).select(F.inline(typed_rules))


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> tuple[DataFrame, int]:
    """Return each host's own and inherited rules in precedence order, and the host count."""
    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name), F.length("host"), "verdict", name.alias("name"), "path"
    )
    rules = rules.dropna(subset=Rule._fields).filter(F.col("host") != "")
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("domain"), rule.alias("rule")
    )
    rules, rule_count = materialize_counted(rules)
    hosts = urls.select("host").distinct()
    domains = hosts.withColumn(
        "domain", F.explode(_host_and_parent_domains(F.col("host")))
    )
    matched = join_dimension(
        domains, rules, "domain", spread_by="host", at_most=rule_count
    )
    sorted_rules = F.sort_array(F.collect_set("rule"), asc=False)
    by_host = matched.groupBy("host").agg(sorted_rules.alias("rules"))
    return materialize_counted(by_host, columnar=True)


def _first_matching_rule(rules: Column, path: Column) -> Column:
    return F.get(F.filter(rules, lambda rule: path.startswith(rule["path"])), 0)


def _host_and_parent_domains(host: Column) -> Column:
    """Return the host and its parent domains, e.g. ``a.b.c``, ``b.c`` and ``c``."""
    label_counts = F.sequence(F.size(F.split(host, r"\.")), F.lit(1))
    return F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )


def _node_key(host_column: str, is_forward: Column | bool) -> Column:
    """Hash a host and direction into a node id, so the graph and its reverse run in one loop."""
    return F.xxhash64(host_column, F.lit(is_forward))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
