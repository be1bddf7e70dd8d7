"""Graph algorithms: hierarchy resolution for forests of any depth, and connected components of small graphs."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, try_add, when

from brewline.operators.frames import union_by_name
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import snapshot

# Per-node traversal state: the highest ancestor reached (null once traversal ends), the distance
# to it, the root's value once reached, and the value of the last node visited below the root.
PATH_COLUMNS = ["_above", "_steps", "_root", "_branch"]


def resolve_hierarchy(
    nodes: DataFrame,
    tree_col: str,
    node_col: str,
    parent_col: str,
    of_root: str,
    of_branch: str,
) -> DataFrame:
    """Add each node's ``depth``, the ``of_root`` value of its root and the ``of_branch`` value of its depth-1 ancestor.

    The new columns are ``depth``, ``root_<of_root>`` and ``branch_<of_branch>``. They are null if
    the path to the root hits a missing parent or a cycle. ``nodes`` must have one row per tree and
    node, a null ``parent_col`` marks a root, and ``of_branch`` must be non-null.

    Uses pointer jumping: each iteration points every unfinished node at its ancestor's ancestor, doubling
    the distance covered, so it takes O(log depth) iterations. Paths are first compressed within each
    Arrow batch, which fully resolves typical trees. The remaining iterations join on individual
    nodes, so a tree does not need to fit in a single task.
    """
    is_root = col(parent_col).isNull()
    is_finished = col("_above").isNull()
    initial_state = {
        "_above": col(parent_col),
        "_steps": when(is_root, 0).otherwise(1).cast("bigint"),
        "_root": when(is_root, col(of_root)),
        "_branch": when(~is_root, col(of_branch)),
    }
    # A missing ancestor makes _steps null, which propagates to all descendants.
    next_state = {
        "_above": col("_up._above"),
        "_steps": try_add("_steps", "_up._steps"),
        "_root": col("_up._root"),
        "_branch": coalesce("_up._branch", "_branch"),
    }

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compress_paths_in_batch(batch, tree_col, node_col) for batch in batches
        )

    sorted_nodes = (
        nodes.repartitionByRange(tree_col, node_col)
        .sortWithinPartitions(tree_col, node_col)
        .withColumns(initial_state)
    )
    current = sorted_nodes.mapInArrow(compress_paths, sorted_nodes.schema)
    finished_dfs = []
    while True:
        current = snapshot(current)
        node_count, pending_count = current.agg(count("*"), count("_above")).first()
        # If an iteration finishes no nodes, the remaining ones can never reach a root.
        if pending_count in (0, node_count):
            break
        pending = current.filter(~is_finished)
        path_lookup = union_by_name([*finished_dfs, current]).select(
            tree_col, col(node_col).alias("_above"), struct(*PATH_COLUMNS).alias("_up")
        )
        ancestors = path_lookup.join(
            pending.select(tree_col, "_above").distinct(),
            [tree_col, "_above"],
            "left_semi",
        )
        finished_dfs.append(current.filter(is_finished))
        current = (
            lookup_join(pending, ancestors, [tree_col, "_above"])
            .withColumns(next_state)
            .drop("_up")
        )

    reached_root = is_finished & col("_steps").isNotNull()
    return union_by_name([*finished_dfs, current]).select(
        *nodes.columns,
        when(reached_root, col("_steps").cast("int")).alias("depth"),
        when(reached_root, col("_root")).alias(f"root_{of_root}"),
        when(reached_root, col("_branch")).alias(f"branch_{of_branch}"),
    )


def _compress_paths_in_batch(
    batch: pa.RecordBatch, tree_col: str, node_col: str
) -> pa.RecordBatch:
    """Advance each node to the highest ancestor reachable using only the rows in this batch."""
    path = {name: batch[name] for name in PATH_COLUMNS}
    for _ in range(batch.num_rows.bit_length()):
        ancestor_idx = pc.index_in(path["_above"], batch[node_col])
        has_ancestor = pc.equal(
            batch[tree_col].take(ancestor_idx), batch[tree_col]
        ).fill_null(False)
        if not has_ancestor.true_count:
            break
        next_path = {name: values.take(ancestor_idx) for name, values in path.items()}
        next_path["_steps"] = pc.add(next_path["_steps"], path["_steps"])
        next_path["_branch"] = pc.coalesce(next_path["_branch"], path["_branch"])
        path = {
            name: pc.if_else(has_ancestor, next_path[name], path[name])
            for name in PATH_COLUMNS
        }
    return pa.record_batch(
        {name: path.get(name, batch[name]) for name in batch.schema.names}
    )


def _label_components(nodes: list[int], links: list[list[int]]) -> list[int]:
    """Label each node with the minimum node ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for node, neighbours in zip(nodes, links):
        for neighbour in neighbours:
            low, high = sorted((find(node), find(neighbour)))
            parent[high] = low
    return [find(node) for node in nodes]


def component_labels(nodes: Column, links: Column) -> Column:
    """Return the minimum node ID in each node's connected component, given arrays of nodes and adjacency lists.

    Each row holds an entire graph, so use this only when graph size has a known bound.
    """

    @arrow_udf("array<bigint>")
    def label(node_lists: pa.Array, adjacency_lists: pa.Array) -> pa.Array:
        labels = map(
            _label_components, node_lists.to_pylist(), adjacency_lists.to_pylist()
        )
        return pa.array(list(labels), pa.list_(pa.int64()))

    return label(nodes, links)
