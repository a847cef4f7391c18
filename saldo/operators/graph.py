"""Iterative graph algorithms over DataFrames of ``source`` and ``target`` ids.

Every iteration is staged in the shared checkpoint folder, so query plans stay short and a lost executor
costs at most one iteration. Neighbours are only ever aggregated, never collected into arrays, and joins
are salted to spread the edges of hubs (high-degree nodes) over many tasks.
"""

from __future__ import annotations

import itertools
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators import skew
from saldo.operators.schema import create_local_df, union_all
from saldo.session import get_shuffle_partitions
from saldo.sources.scratch import Staged

# After this many iterations most of a well-connected graph is reached, so most edges can be pruned. A search
# that takes twice as many is probably following long paths.
_FIRST_PRUNING = 4


class _StagedEdges(Staged):
    """Staged edges with their row ``count`` and the hot keys (``hubs``) of each endpoint column."""

    def __init__(self, edges: DataFrame) -> None:
        key_sketches = {
            endpoint: skew.frequent_keys(edges, endpoint)
            for endpoint in ("source", "target")
        }
        super().__init__(edges, "edges", count=F.count("*"), **key_sketches)
        self.count = self.metrics["count"]
        self.hubs = {
            endpoint: skew.pick_hot_keys(edges, self.metrics[endpoint], self.count)
            for endpoint in key_sketches
        }
        self._by_source: DataFrame | None = None

    def join(
        self, edges: DataFrame, endpoint: str, nodes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``nodes``, keyed by ``node``, to one ``endpoint`` of these edges or of edges derived from them."""
        return skew.salted_join(
            edges,
            nodes.withColumnRenamed("node", endpoint),
            [endpoint],
            self.hubs[endpoint],
            how,
        )

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of ``nodes``, joined with the node columns.

        The edges are partitioned and sorted by source on first use, so later calls shuffle only the nodes.
        """
        hubs = self.hubs["source"]
        join_keys = ["source", skew.SALT]
        if self._by_source is None:
            salted = skew.salt_hot_keys(self.rows, "source", hubs)
            partitioned = salted.repartition(
                get_shuffle_partitions(nodes.sparkSession), *join_keys
            )
            self._by_source = partitioned.sortWithinPartitions(*join_keys).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        sources = skew.replicate_hot_keys(
            nodes.withColumnRenamed("node", "source"), "source", hubs
        )
        return self._by_source.join(sources, join_keys)

    def discard(self) -> None:
        if self._by_source is not None:
            self._by_source.unpersist()
        super().discard()


def _to_undirected(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return edges.select(
        F.least(source_col, target_col).alias("source"),
        F.greatest(source_col, target_col).alias("target"),
    ).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id and size of its ``component``, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into whichever
    of itself and its neighbours ranks highest: hubs rank by degree, and all others by a per-iteration hash.
    That shrinks even a long path by a constant factor, so the number of iterations is logarithmic, and the
    edge count never grows.
    """
    edges = _StagedEdges(_to_undirected(input_edges, "source", "target"))
    contractions = []
    while edges.count or not contractions:
        neighbours_expr = "stack(4, source, source, source, target, target, target, target, source) AS (node, neighbour)"
        hub_weight = skew.salt_buckets_for_key(
            "neighbour", edges.hubs["source"]
        ) + skew.salt_buckets_for_key("neighbour", edges.hubs["target"])
        tiebreaker = F.xxhash64(F.lit(len(contractions)), "neighbour") / 2.0**64
        parent = F.max_by("neighbour", hub_weight + tiebreaker).alias("parent")
        assignments = edges.rows.selectExpr(neighbours_expr).groupBy("node").agg(parent)
        contractions.append(
            Staged(
                assignments,
                "merges",
                count=F.count("*"),
                parents=skew.frequent_keys(assignments, "parent"),
            )
        )
        parents = contractions[-1].rows
        relabelled = edges.join(
            edges.rows, "source", parents.withColumnRenamed("parent", "one")
        )
        relabelled = edges.join(
            relabelled, "target", parents.withColumnRenamed("parent", "other")
        )
        edges = _replace_staged(
            edges,
            _StagedEdges(
                _to_undirected(relabelled.where("one <> other"), "one", "other")
            ),
        )

    roots = contractions[-1].rows
    for contraction in reversed(contractions[:-1]):
        parent_roots = roots.selectExpr("node AS parent", "parent AS root")
        hubs = skew.pick_hot_keys(
            input_edges, contraction.metrics["parents"], contraction.metrics["count"]
        )
        joined = skew.salted_join(
            contraction.rows, parent_roots, ["parent"], hubs, "left"
        )
        roots = joined.select("node", F.coalesce("root", "parent").alias("parent"))
    members = Staged(
        roots.withColumn(skew.SALT, skew.deterministic_salt(roots, "node")),
        "components",
    ).rows
    for staged in (edges, *contractions):
        staged.discard()

    # One component usually holds most nodes, so salt the aggregation and the join to avoid skew.
    component_window = Window.partitionBy("parent")
    component_stats = members.groupBy("parent", skew.SALT).agg(
        F.min(F.min("node")).over(component_window).alias("component"),
        F.sum(F.count("*")).over(component_window).alias("size"),
    )
    return members.join(component_stats, ["parent", skew.SALT]).select(
        "node", "component", "size"
    )


def page_rank(
    input_edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of iterations from uniform scores.

    Duplicate edges add weight, and a sink (a node without outgoing edges) distributes its score over all nodes.
    """
    weighted_edges = _StagedEdges(
        input_edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    endpoints = weighted_edges.rows.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, outgoing)"
    )
    is_sink = F.col("outgoing") == 0
    nodes = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.lit(0.0).alias("received")
    )
    ranks = Staged(nodes, "ranks", nodes=F.count("*"), sinks=F.count_if(is_sink))
    node_count = max(ranks.metrics["nodes"], 1)
    sink_count = ranks.metrics["sinks"]

    # A node's score is a base score shared by all nodes, plus the damped sum of its incoming contributions.
    base_score = 1 / node_count
    received_by_sinks = 0.0
    try:
        for _ in range(iterations):
            score_per_edge = (base_score + damping * F.col("received")) / F.col(
                "outgoing"
            )
            messages = weighted_edges.leaving(
                ranks.rows.where(~is_sink).select(
                    "node", score_per_edge.alias("per_link")
                )
            )
            contributions = [
                messages.selectExpr("target AS node", "weight * per_link AS received"),
                ranks.rows.drop("received"),
            ]
            received = F.coalesce(F.sum("received"), F.lit(0.0)).alias("received")
            new_ranks = (
                union_all(contributions)
                .groupBy("node")
                .agg(F.max("outgoing").alias("outgoing"), received)
            )
            ranks = _replace_staged(
                ranks,
                Staged(
                    new_ranks, "ranks", sinks=F.sum(F.when(is_sink, F.col("received")))
                ),
            )
            total_sink_score = sink_count * base_score + damping * received_by_sinks
            base_score = (1 - damping + damping * total_sink_score) / node_count
            received_by_sinks = ranks.metrics["sinks"] or 0.0
    finally:
        weighted_edges.discard()
    return ranks.rows.select(
        "node", (base_score + damping * F.col("received")).alias("score")
    )


def earliest_arrivals(input_edges: DataFrame, origin: int, start: date) -> DataFrame:
    """Return each ``node`` reachable from ``origin`` by a time-respecting path, with its earliest arrival date.

    Edges have a ``day``, which may not decrease along a path or precede ``start``. Edges are relaxed
    until no arrival changes. Each time the iteration count has doubled, edges that can no longer
    improve an arrival are pruned. A long search also keeps one shortcut edge into each node and doubles
    its length every iteration (pointer jumping), so a path does not take one iteration per edge.
    """
    eligible_edges = input_edges.where(F.col("day") >= start).selectExpr(
        "source", "target", "day AS leaves", "day AS arrives"
    )
    edges = _StagedEdges(eligible_edges.distinct())
    shortcuts = None
    state = None
    next_pruning = _FIRST_PRUNING
    reached = frontier = create_local_df(
        input_edges.sparkSession, [{"node": origin, "reached_on": start}]
    )
    for iteration in itertools.count(1):
        candidates = [_candidate_arrivals(edges.leaving(frontier))]
        if shortcuts:
            candidates.append(
                _candidate_arrivals(shortcuts.join(shortcuts.rows, "source", reached))
            )
        arrival = F.min(F.least("offered", "reached_on"))
        by_node = union_all([*candidates, reached]).groupBy("node")
        best_arrivals = by_node.agg(
            arrival.alias("reached_on"),
            (~arrival.eqNullSafe(F.min("reached_on"))).alias("improved"),
        )
        state = _replace_staged(
            state, Staged(best_arrivals, "arrivals", improved=F.count_if("improved"))
        )
        reached = state.rows.drop("improved")
        frontier = state.rows.where("improved")
        if not state.metrics["improved"]:
            break
        if iteration == next_pruning:
            remaining_edges = edges.join(edges.rows, "target", reached, "left").where(
                "(arrives < reached_on) IS NOT FALSE"
            )
            edges = _replace_staged(
                edges, _StagedEdges(remaining_edges.select(eligible_edges.columns))
            )
            next_pruning = 2 * iteration
            if iteration > _FIRST_PRUNING:
                shortcuts = _replace_staged(
                    shortcuts,
                    _add_shortcut_edges(edges, _earliest_incoming_edges(edges.rows)),
                )
        elif shortcuts:
            shortcuts = _replace_staged(
                shortcuts, _add_shortcut_edges(shortcuts, shortcuts.rows)
            )
    for staged in filter(None, (edges, shortcuts)):
        staged.discard()
    return reached


def _replace_staged[T: Staged](previous: T | None, current: T) -> T:
    if previous:
        previous.discard()
    return current


def _candidate_arrivals(outgoing_edges: DataFrame) -> DataFrame:
    return outgoing_edges.where("reached_on <= leaves").selectExpr(
        "target AS node", "arrives AS offered"
    )


def _earliest_incoming_edges(edges: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("arrives", "leaves", "source")).alias("way")
    return edges.groupBy("target").agg(earliest).select("target", "way.*")


def _add_shortcut_edges(edges: _StagedEdges, incoming_edges: DataFrame) -> _StagedEdges:
    """Extend each node's single incoming edge backwards by that of its source, if the dates are in order.

    A shortcut always represents a real path, so it cannot change the result.
    """
    predecessors = incoming_edges.selectExpr(
        "target AS node",
        "source AS far_source",
        "leaves AS far_leaves",
        "arrives AS ready",
    )
    extended = edges.join(incoming_edges, "source", predecessors, "left").selectExpr(
        "if(ready <= leaves, far_source, source) AS source",
        "target",
        "if(ready <= leaves, far_leaves, leaves) AS leaves",
        "arrives",
    )
    return _StagedEdges(extended)
