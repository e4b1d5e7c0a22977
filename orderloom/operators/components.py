"""Distributed connected components for graphs of any size."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from orderloom.operators.shares import add_group_totals
from orderloom.sources.scratch import materialize


def connected_components(
    edges: DataFrame, edges_per_piece: int = 2_000_000
) -> DataFrame:
    """Find the connected components of an undirected graph whose edges are given as two bigint columns.

    Returns each `node` with its `group_id` (the minimum node ID in its component) and `group_size`.

    Each pass contracts bounded chunks of the edge list to one root per local component. Roots that share a node
    form the next, smaller graph. Roots are chosen by a hash that is reseeded on each pass, so even a long chain
    shrinks by a constant fraction each time, and the edges of a high-degree node can span multiple chunks. Once
    the edges fit in one chunk, a final pass resolves the remaining components.
    """
    parents_per_pass = []
    edges = materialize(edges.toDF("a", "b"))
    for seed in count():
        if edges.count() <= edges_per_piece:
            final_roots = _find_local_roots(edges.coalesce(1), seed, edges_per_piece)
            labels = materialize(
                final_roots.select("node", col("root").alias("leader"))
            )
            break
        roots = materialize(
            _find_local_roots(edges.repartitionByRange("a", "b"), seed, edges_per_piece)
        )
        parents = materialize(
            roots.groupBy("node").agg(
                min_by("root", struct("rank", "root")).alias("leader")
            )
        )
        parents_per_pass.append(parents)
        roots_to_merge = roots.join(parents, "node").filter(
            col("root") != col("leader")
        )
        edges = materialize(
            roots_to_merge.select(
                col("leader").alias("a"), col("root").alias("b")
            ).distinct()
        )

    for parents in reversed(parents_per_pass):
        propagated = parents.join(labels.toDF("leader", "final"), "leader", "left")
        labels = materialize(
            propagated.select("node", coalesce("final", "leader").alias("leader"))
        )
    components = add_group_totals(
        labels,
        ["leader"],
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return components.drop("leader")


def _find_local_roots(edges: DataFrame, seed: int, edges_per_piece: int) -> DataFrame:
    """Find each node's `root` within each chunk of edges: the node with the lowest `rank` in its local component."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, endpoint_idx = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([a_rank, b_rank])[first_idx]
        by_rank = np.argsort(ranks, kind="stable")
        left, right = np.split(np.argsort(by_rank)[endpoint_idx], 2)

        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        return pa.record_batch(
            {
                "node": nodes[by_rank],
                "root": nodes[by_rank[root]],
                "rank": ranks[by_rank[root]],
            }
        )

    def contract_partition(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk = [*chunk, batch]
            num_edges = num_edges + batch.num_rows
            if num_edges >= edges_per_piece:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield contract_chunk(chunk)

    ranked = edges.select(
        "a",
        "b",
        *(xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    return ranked.mapInArrow(
        contract_partition, "node bigint, root bigint, rank bigint"
    )
