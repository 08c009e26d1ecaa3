"""Distributed connected components, without loading the whole graph into any one task.

Each iteration contracts bounded blocks of edges into stars that connect the same nodes, then
applies the large-star and small-star steps (Kiveris et al., 2014) across blocks. These use an
aggregation and a salted join, so even a node with a third of all edges doesn't cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import join_dimension, stack
from shelfspark.scratch import materialize_counted

LINK_SCHEMA = "child long, parent long"
LINKS_PER_BLOCK = 1 << 20

Links = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Map each node (``child``) to its component's minimum node (``parent``), which gets no row.

    ``edges`` is an undirected edge list with two integer columns. Self-loops and nulls are ignored.
    """

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches)
        return contract_to_stars(edge_batches, links_per_block)

    endpoints = (F.col(name).cast("long") for name in ("child", "parent"))
    edges, edge_count = materialize_counted(
        edges.toDF("child", "parent").select(*endpoints).dropna()
    )
    while True:
        blocks = edges.coalesce(max(1, math.ceil(edge_count / links_per_block)))
        edges, edge_count = materialize_counted(
            blocks.mapInArrow(contract, LINK_SCHEMA), columnar=True
        )
        if _are_disjoint_stars(edges):
            return edges
        edges, edge_count = materialize_counted(_large_star(edges))
        edges, edge_count = materialize_counted(_small_star(edges))


def contract_to_stars(
    batches: Iterable[Links], links_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to the minimum node of its component within each block."""
    buffer: list[Links] = []
    edge_count = 0
    for left, right in batches:
        for start in range(0, len(left), links_per_block):
            buffer.append(
                (left[start:][:links_per_block], right[start:][:links_per_block])
            )
            edge_count += len(buffer[-1][0])
            if edge_count >= links_per_block:
                yield _contract_block(buffer)
                buffer, edge_count = [], 0
    if buffer:
        yield _contract_block(buffer)


def _contract_block(edge_batches: list[Links]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[roots[is_child]]})


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check that every child has exactly one edge, and is therefore not also a parent."""
    endpoints = stack(
        edges.select(F.col("child").alias("node"), F.lit(True).alias("is_child")),
        edges.select(F.col("parent").alias("node"), F.lit(False).alias("is_child")),
    )
    not_converged = (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").count() == 0


def _min_parents(edges: DataFrame, key_column: str) -> DataFrame:
    return (
        edges.groupBy(F.col("child").alias("node"))
        .agg(F.min("parent"))
        .toDF(key_column, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's minimum parent, if it has one."""
    min_parents = _min_parents(edges, "parent")
    joined_df = join_dimension(edges, min_parents, "parent", "left", spread_by="child")
    return joined_df.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's edge to its minimum parent, and attach its other parents to that node."""
    joined_df = join_dimension(
        edges, _min_parents(edges, "child"), "child", spread_by="parent"
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined_df.select(child, "least").toDF("child", "parent").distinct()
