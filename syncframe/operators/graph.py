"""Graph traversals whose iteration count is logarithmic in the depth of the graph.

Nodes may be of any comparable type, including structs. Every iteration is written to the shared
scratch directory, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import with_match_flag, lookup_join

# How `find_nearest_origins` obtained a label in its last iteration. Ties keep the existing label.
_KEPT, _BY_SHORTCUT, _BY_EDGE = range(3)


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` pointers to find the `root` and `depth` of every `node`.

    `edges` has one row per node with a parent; any other node is a root. A node whose path leads
    into a cycle is flagged `in_loop` and has a null root and depth. Uses pointer jumping: each
    iteration doubles how far unresolved nodes point.
    """
    first_hop = col("parent").alias("root"), lit(1).cast("long").alias("depth")
    non_roots = edges.select(col("node").alias("root"))
    initial_state = with_match_flag(
        edges.select("node", *first_hop), non_roots, ["root"], "open"
    )
    state, counts = save_measured(initial_state, open=count_if("open"))
    resolved = [state.filter(~col("open"))]
    # Depths are contiguous, so once an iteration resolves no nodes, only cycles remain.
    while 0 < counts["open"] < counts["rows"]:
        unresolved = state.filter("open")
        ancestors = union_all([unresolved, *resolved]).select(
            col("node").alias("root"), struct("root", "depth", "open").alias("ahead")
        )
        depth = (col("depth") + col("ahead.depth")).alias("depth")
        next_state = lookup_join(unresolved, ancestors, ["root"], "inner").select(
            "node", "ahead.root", depth, "ahead.open"
        )
        state, counts = save_measured(next_state, open=count_if("open"))
        resolved.append(state.filter(~col("open")))
    cyclic_nodes = state.filter("open").select("node", "open")
    return union_all([*resolved, cyclic_nodes]).withColumnRenamed("open", "in_loop")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` on an edge (`a`, `b`) to `component`, the smallest node connected to it.

    The smallest node itself is omitted. Each iteration links every node to its smallest
    neighbour and contracts each tree to its root, which at least halves the node count every
    two iterations.
    """
    members = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    edges, counts = save_measured(_canonicalize_edges(edges))
    while counts["rows"]:
        roots = find_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        new_members = roots.select("node", col("root").alias("component"))
        members = union_all(
            [_replace_with_roots(members, "component", roots), new_members]
        )
        contracted_edges = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        )
        edges, counts = save_measured(_canonicalize_edges(contracted_edges))
    return members


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each `node` that reaches one.

    Ties go to the smallest origin. `origins` maps `node` to its `origin` label, and `edges` point
    from `node` to `target`. Besides the edges, each iteration tries one shortcut per node, twice
    as long as in the previous iteration, so long chains converge quickly. Shortcuts follow each
    node's edge with the lowest `rank`.
    """
    edges = save_scratch(edges.withColumn("length", lit(1).cast("long")))
    single_hops = edges.groupBy("node", "length").agg(
        min_by("target", "rank").alias("target")
    )
    label = struct(
        lit(0).cast("long").alias("hops"), "origin", lit(_BY_EDGE).alias("via")
    )
    labels, counts = _save_labels(origins.select("node", label.alias("label")))
    shortcuts = single_hops
    while counts["improved"]:
        # Longer shortcuts cannot help once shorter ones stop improving labels, so reset them.
        shortcuts = save_scratch(
            _double_paths(shortcuts if counts["by_shortcut"] else single_hops)
        )
        candidates = [
            labels.withColumn("label", col("label").withField("via", lit(_KEPT))),
            _propagate_labels(
                edges, labels.filter(col("label.via") != _KEPT), _BY_EDGE
            ),
            _propagate_labels(shortcuts, labels, _BY_SHORTCUT),
        ]
        best_labels = (
            union_all(candidates).groupBy("node").agg(F.min("label").alias("label"))
        )
        labels, counts = _save_labels(best_labels)
    return labels.select("node", "label.hops", "label.origin")


def _save_labels(labels: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    via = col("label.via")
    return save_measured(
        labels,
        improved=count_if(via != _KEPT),
        by_shortcut=count_if(via == _BY_SHORTCUT),
    )


def _propagate_labels(paths: DataFrame, labels: DataFrame, via: int) -> DataFrame:
    hops = col("label.hops") + col("length")
    candidate = struct(hops.alias("hops"), "label.origin", lit(via).alias("via"))
    labeled_paths = lookup_join(
        paths, labels.withColumnRenamed("node", "target"), ["target"], "inner"
    )
    return labeled_paths.select("node", candidate.alias("label"))


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        col("node").alias("target"), struct("target", "length").alias("on")
    )
    return lookup_join(paths, next_paths, ["target"], "inner").select(
        "node", "on.target", (col("length") + col("on.length")).alias("length")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that `a` > `b`, and deduplicate."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, roots.select(col("node").alias(column), "root"), [column]
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")
